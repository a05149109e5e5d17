"""Jobs without a SQL statement, checked against plain-Python versions."""

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from barforge.plans import queries
from barforge.streaming import jobs
from tests.test_decode_bruteforce import decode_message

FOLDERS = ["sf0.001", "odd"]


def consumer_candles(messages, width):
    """The consumer's rules, one trade at a time, as a reader of the log would."""
    seen, trades = set(), []
    for m in messages:
        pos = (m["msg_partition"], m["msg_offset"])
        t = decode_message(m["value"])
        if t is None or pos in seen:
            continue
        seen.add(pos)
        trades.append(((m["msg_ts"], m["msg_partition"], m["msg_offset"]), t))
    trades.sort(key=lambda x: x[0])
    open_by, out = {}, {}
    for _, (pid, qty, price, ms) in trades:
        w = ms - ms % (width * 1000)
        cur = open_by.get(pid)
        if cur is not None and w < cur[0]:
            continue
        if cur is not None and w == cur[0]:
            cur[2], cur[3], cur[4] = max(cur[2], price), min(cur[3], price), price
            cur[5] += qty
            cur[6] += 1
            continue
        if cur is not None:
            out[(pid, width, cur[0])] = tuple(cur[1:])
        open_by[pid] = [w, price, price, price, price, qty, 1]
    return out


def _as_dict(df):
    return {(r["symbol"], r["time_frame"], int(r["time"].timestamp() * 1000)):
            (r["open"], r["high"], r["low"], r["close"], r["volume"], r["num_trades"])
            for r in df.collect()}


def _same(have, want):
    assert set(have) == set(want)
    for k, v in want.items():
        h = have[k]
        assert h[:4] == v[:4] and h[5] == v[5], k
        assert math.isclose(h[4], v[4], rel_tol=1e-9), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_consumer_rules(spark, data_dir, folder):
    base = data_dir / folder
    messages = pq.read_table(base / "trade_messages.parquet").to_pylist()
    want = consumer_candles(messages, 60)
    _same(_as_dict(queries.topic_candle_replay(spark, str(base), 60)), want)
    _same(_as_dict(jobs.trade_consumer(spark, str(base), 60)), want)


def test_multi_frame_consumer_rules(spark, data_dir):
    base = data_dir / "sf0.001"
    messages = pq.read_table(base / "trade_messages.parquet").to_pylist()
    want = {}
    for w in jobs.ALL_WIDTHS:
        want.update(consumer_candles(messages, w))
    _same(_as_dict(jobs.multi_frame_consumer(spark, str(base))), want)


def _custom(df, p_atr=7, p_rsi=7, p_sma=50, p_ema=20, fast=5, slow=35):
    out = []
    for _, g in df.sort_values("time").groupby(["symbol", "time_frame"], sort=False):
        c, h, lo = g["close"].tolist(), g["high"].tolist(), g["low"].tolist()
        for i in range(len(c)):
            n = i + 1
            tr = [max(h[j] - lo[j], abs(h[j] - c[j - 1]), abs(lo[j] - c[j - 1])) for j in
                  range(max(1, i - p_atr), i + 1)]
            atr = sum(tr) / len(tr) if n >= p_atr + 2 else None
            rsi = None
            if n >= p_rsi + 2:
                d = [c[j] - c[j - 1] for j in range(i - p_rsi, i + 1)]
                gain = sum(max(x, 0) for x in d) / len(d)
                loss = sum(max(-x, 0) for x in d) / len(d)
                rsi = 100.0 if loss == 0 else 100 - 100 / (1 + gain / loss)
            sma = sum(c[i - p_sma + 1:i + 1]) / p_sma if n >= p_sma + 1 else None
            a = 2 / (p_ema + 1)
            ema = (sum(a * (1 - a) ** j * c[i - j] for j in range(p_ema))
                   if n >= p_ema + 1 else None)
            macd = ((2 / (fast + 1) - 2 / (slow + 1)) * c[i - slow + 1]
                    if n >= slow + 1 else None)
            vals = [None if (v is not None and v == 0) else v for v in (atr, sma, ema, macd)]
            out.append((g["symbol"].iloc[i], int(g["time_frame"].iloc[i]), g["time"].iloc[i],
                        vals[0], rsi, vals[1], vals[2], vals[3]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_custom_periods(spark, data_dir, folder):
    base = data_dir / folder
    raw = pq.read_table(base / "candles.parquet").to_pandas()
    raw["time"] = raw["time"].dt.tz_convert("UTC").dt.tz_localize(None)
    latest = (raw.sort_values("inserted_at")
              .drop_duplicates(["symbol", "time_frame", "time"], keep="last"))
    want = {(s, tf, pd.Timestamp(t)): v for s, tf, t, *v in _custom(latest)}
    got = queries.indicator_custom_periods(spark, str(base)).collect()
    assert len(got) == len(want)
    for r in got:
        v = want[(r["symbol"], r["time_frame"], pd.Timestamp(r["time"]))]
        for a, b in zip((r["atr"], r["rsi"], r["sma"], r["ema"], r["macd"]), v):
            assert (a is None) == (b is None)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_partitions(spark, data_dir, folder):
    base = str(data_dir / folder)
    got = queries.key_partition_assignment(spark, base, partitions=12).collect()
    again = queries.key_partition_assignment(spark, base, partitions=12).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert len({r["key"] for r in got}) == len(got)
    assert all(0 <= r["partition"] < 12 for r in got)
    assert all("/" not in r["key"] for r in got)
    valid = queries.trade_message_roundtrip(spark, base).count()
    assert sum(r["messages"] for r in got) == valid
