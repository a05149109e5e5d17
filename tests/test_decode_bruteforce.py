"""Frame and message decoding against a plain-Python reading of the rules."""

import json
import math
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from barforge.plans import queries

ISO_Z = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?Z$")
NUMBER = re.compile(r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _millis(ts):
    if not isinstance(ts, str):
        return None
    m = ISO_Z.match(ts)
    if not m:
        return None
    try:
        base = datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    frac = (m.group(3) or "").ljust(3, "0")[:3]
    return int(base.timestamp()) * 1000 + int(frac)


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def decode_frame(text):
    """(trades, rejected) for one frame text; None when it is a heartbeat."""
    if "heartbeat" in text:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return [], True
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), list):
        return [], True
    out = []
    for e in obj["data"]:
        if not isinstance(e, dict) or not isinstance(e.get("symbol"), str):
            return [], True
        price, qty, ms = _number(e.get("price")), _number(e.get("qty")), _millis(e.get("timestamp"))
        if price is None or qty is None or ms is None:
            return [], True
        out.append((e["symbol"], price, qty, ms))
    return out, False


def decode_message(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    pid, ms = obj.get("product_id"), obj.get("timestamp_ms")
    q, p = _number(obj.get("quantity")), _number(obj.get("price"))
    if not isinstance(pid, str) or isinstance(ms, bool) or not isinstance(ms, int):
        return None
    if q is None or p is None:
        return None
    return pid, q, p, ms


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_frame_decode_and_rejects(spark, data_dir, folder):
    base = data_dir / folder
    frames = pq.read_table(base / "feed_frames.parquet").to_pylist()
    want_trades, want_rejects = set(), set()
    for f in frames:
        got = decode_frame(f["value"])
        if got is None:
            continue
        trades, rejected = got
        if rejected:
            want_rejects.add(f["frame_no"])
        for pos, (sym, price, qty, ms) in enumerate(trades):
            want_trades.add((f["frame_no"], pos, sym, price, qty, ms))
    have = {tuple(r) for r in queries.frame_decode(spark, str(base)).collect()}
    assert have == want_trades
    rejects = queries.frame_rejects(spark, str(base)).collect()
    assert sorted(r["frame_no"] for r in rejects) == sorted(want_rejects)
    assert all(r["reason"] for r in rejects)
    ingested = queries.frame_ingest(spark, str(base)).collect()
    assert len(ingested) == len(want_trades)
    for r in ingested:
        v = json.loads(r["value"])
        assert set(v) == {"product_id", "quantity", "price", "timestamp_ms"}
        assert r["key"] == v["product_id"].replace("/", "-")


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_decode_and_rejects(spark, data_dir, folder):
    base = data_dir / folder
    msgs = pq.read_table(base / "trade_messages.parquet").to_pylist()
    want, bad = {}, set()
    for m in msgs:
        pos = (m["msg_partition"], m["msg_offset"])
        got = decode_message(m["value"])
        if got is None:
            bad.add(pos)
        else:
            want[pos] = (m["msg_ts"].replace(tzinfo=None),) + got
    have = {(r["msg_partition"], r["msg_offset"]): (r["msg_ts"], r["product_id"], r["quantity"],
                                                    r["price"], r["timestamp_ms"])
            for r in queries.trade_message_decode(spark, str(base)).collect()}
    assert len(queries.trade_message_decode(spark, str(base)).collect()) == len(have)
    assert have == want
    rejected = [(r["msg_partition"], r["msg_offset"])
                for r in queries.trade_message_rejects(spark, str(base)).collect()]
    assert sorted(rejected) == sorted(bad)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_is_exact_json(spark, data_dir, folder):
    base = str(data_dir / folder)
    valid = {r["seq"]: r for r in queries.subscribed_symbols(spark, base, symbols=tuple(
        r["product_id"] for r in spark.read.parquet(f"{base}/trades.parquet")
        .select("product_id").distinct().collect())).collect()}
    for r in queries.trade_message_encode(spark, base).collect():
        v = json.loads(r["value"])
        t = valid[r["seq"]]
        assert list(v) == ["product_id", "quantity", "price", "timestamp_ms"]
        assert v["product_id"] == t["product_id"]
        assert v["quantity"] == t["quantity"] and v["price"] == t["price"]
        assert v["timestamp_ms"] == t["timestamp_ms"]
        assert r["key"] == t["product_id"].replace("/", "-")
    assert len(valid) == queries.trade_message_encode(spark, base).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_quantiles_rule(spark, data_dir, folder):
    base = data_dir / folder
    trades = pq.read_table(base / "trades.parquet").to_pylist()
    lags = {}
    seen = set()
    for t in trades:
        if t["price"] is None or t["quantity"] is None or t["timestamp_ms"] is None:
            continue
        if t["seq"] in seen:
            continue
        seen.add(t["seq"])
        ms = int(t["received_at"].timestamp() * 1_000_000) // 1000
        lags.setdefault(t["product_id"], []).append(ms - t["timestamp_ms"])
    out = {r["symbol"]: r for r in queries.arrival_lag_quantiles(spark, str(base)).collect()}
    assert set(out) == set(lags)
    for sym, values in lags.items():
        values.sort()
        r = out[sym]
        assert r["trades"] == len(values) and r["max_ms"] == values[-1]
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = r[col]
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            if len(values) < 100:
                assert v == values[math.ceil(q * len(values)) - 1], (sym, q)
            else:
                assert q - 0.01 <= share <= q + 0.01 or v == values[math.ceil(q * len(values)) - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_frame_backfill_candles(spark, data_dir, folder):
    base = data_dir / folder
    trades = {}
    for f in pq.read_table(base / "feed_frames.parquet").to_pylist():
        got = decode_frame(f["value"])
        if got is None or got[1]:
            continue
        for pos, t in enumerate(got[0]):
            trades[(f["frame_no"], pos)] = t
    want = {}
    for arrival in sorted(trades):
        sym, price, qty, ms = trades[arrival]
        for width in (60, 3600, 14400, 86400):
            w = ms - ms % (width * 1000)
            c = want.get((sym, width, w))
            if c is None:
                want[(sym, width, w)] = [price, price, price, price, qty, 1]
            else:
                c[1], c[2], c[3] = max(c[1], price), min(c[2], price), price
                c[4] += qty
                c[5] += 1
    have = queries.frame_backfill(spark, str(base)).collect()
    assert len(have) == len(want)
    for r in have:
        key = (r["symbol"], r["time_frame"], int(r["time"].timestamp() * 1000))
        o, h, lo, c, v, n = want[key]
        assert (r["open"], r["high"], r["low"], r["close"], r["num_trades"]) == (o, h, lo, c, n)
        assert math.isclose(r["volume"], v, rel_tol=1e-9)
