"""Small hand-built inputs with known answers (frames, late trades, indicators)."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barforge.operators import candles, indicators, ingest, replay
from barforge.sources.schemas import CANDLES, FEED_FRAMES, TRADES

T0 = datetime(2024, 1, 1)

# Frames made up for the test: a heartbeat, trade frames, an empty frame,
# control frames, text that is not JSON and a trade frame mentioning heartbeat.
FRAMES = [
    '{"channel":"heartbeat"}',
    '{"data":[{"symbol":"BTC/USD","price":100.0,"qty":1.0,"timestamp":"2024-01-01T00:00:01.123999Z"},'
    '{"symbol":"BTC/USD","price":105,"qty":0.5,"timestamp":"2024-01-01T00:00:02Z"}]}',
    '{"data":[]}',
    '{"method":"subscribe","success":true}',
    '{"data":[{"system":"online"}]}',
    'not json',
    '{"note":"heartbeat","data":[{"symbol":"BTC/USD","price":1,"qty":1,"timestamp":"2024-01-01T00:00:03Z"}]}',
    '{"data":[{"symbol":"ETH/USD","price":"10.5","qty":2,"timestamp":"2024-01-01T00:00:04.5Z"}]}',
    '{"data":[{"symbol":"ETH/USD","price":1,"qty":2,"timestamp":"2024-01-01T00:00:04+00:00"}]}',
]


def test_frames(spark):
    df = spark.createDataFrame(
        [(i + 1, T0, v) for i, v in enumerate(FRAMES)] + [(2, T0, FRAMES[1])], FEED_FRAMES)
    trades, rejects = ingest.decode_frames(df)
    got = sorted(tuple(r) for r in trades.collect())
    assert got == [(2, 0, "BTC/USD", 100.0, 1.0, 1704067201123),
                   (2, 1, "BTC/USD", 105.0, 0.5, 1704067202000),
                   (8, 0, "ETH/USD", 10.5, 2.0, 1704067204500)]
    assert sorted(r["frame_no"] for r in rejects.collect()) == [4, 5, 6, 9]


# Trades made up for the test, out of order (offset ms from 2024-01-01).
OUT_OF_ORDER = [
    (1, "BTC/USD", 10000, 100.0, 1.0), (2, "BTC/USD", 5000, 105.0, 2.0),
    (3, "BTC/USD", 59999, 95.0, 0.5), (4, "BTC/USD", 30000, 102.0, 1.5),
    (5, "ETH/USD", 20000, 10.0, 4.0), (6, "BTC/USD", 60000, 103.0, 1.0),
    (7, "BTC/USD", 45000, 999.0, 9.0), (8, "ETH/USD", 50000, 11.0, 1.0),
    (9, "BTC/USD", 180000, 104.0, 2.0),
]
BASE_MS = 1704067200000


@pytest.fixture
def late_trades(spark):
    rows = [(s, p, price, q, BASE_MS + off, T0) for s, p, off, price, q in OUT_OF_ORDER]
    rows.append(rows[3])  # a re-delivered copy
    return spark.createDataFrame(rows, TRADES)


def _ohlc(df):
    return {(r["symbol"], int(r["time"].timestamp() * 1000) - BASE_MS):
            (r["open"], r["high"], r["low"], r["close"], r["volume"], r["num_trades"])
            for r in df.collect()}


def test_consumer_replay(late_trades):
    valid = late_trades.distinct()
    got = _ohlc(replay.closed_candles(valid, 60))
    assert got == {("BTC/USD", 0): (100, 105, 95, 102, 5, 4),
                   ("BTC/USD", 60000): (103, 103, 103, 103, 1, 1)}
    late = [(r["seq"], r["open_window"]) for r in replay.late_trades(valid, 60).collect()]
    assert late == [(7, datetime(2024, 1, 1, 0, 1))]
    still_open = _ohlc(replay.open_windows(late_trades, 60))
    assert still_open == {("BTC/USD", 180000): (104, 104, 104, 104, 2, 1),
                          ("ETH/USD", 0): (10, 11, 10, 11, 5, 2)}


def test_plain_and_event_order_candles(late_trades):
    valid = late_trades.distinct()
    assert _ohlc(candles.ohlcv(valid, 60)) == {
        ("BTC/USD", 0): (100, 999, 95, 999, 14, 5), ("ETH/USD", 0): (10, 11, 10, 11, 5, 2),
        ("BTC/USD", 60000): (103, 103, 103, 103, 1, 1),
        ("BTC/USD", 180000): (104, 104, 104, 104, 2, 1)}
    assert _ohlc(candles.ohlcv_event_order(valid, 60))[("BTC/USD", 0)] == (
        105, 999, 95, 95, 14, 5)


def _series(name, i):
    if name == "FLAT":
        c = 100.0
        return c, c, c
    if name == "UP":
        c = 100.0 + i
        return c + 1, c - 1, c
    if name == "DOWN":
        c = 100.0 - i
        return c + 1, c - 1, c
    c = 100.0 + (7 * i) % 11
    return c + 1 + i % 3, c - 1 - i % 2, c


@pytest.fixture
def series(spark):
    rows = []
    for name in ("FLAT", "UP", "DOWN", "ZIG"):
        for i in range(1, 31):
            high, low, close = _series(name, i)
            t = T0 + timedelta(minutes=i)
            rows.append((t, name, 60, close, high, low, close, 1.0, 1, T0))
            if i == 10:  # an older version of the same candle, replaced on read
                rows.append((t, name, 60, 0.0, 0.0, 0.0, 0.0, 1.0, 1, T0 - timedelta(days=1)))
    return spark.createDataFrame(rows, CANDLES)


def _values(df, cols):
    return {(r["symbol"], r["n"]): tuple(None if r[c] is None else round(r[c], 6) for c in cols)
            for r in df.collect()}


CLASSIC = {
    ("ZIG", 14): (None, None, None, None, None, None),
    ("ZIG", 15): (None, None, 91.212257, 105.285714, None, None),
    ("ZIG", 16): (6.466667, 46.666667, 90.798348, 105.214286, None, None),
    ("ZIG", 26): (7.066667, 53.846154, 91.212257, 105.285714, None, None),
    ("ZIG", 27): (6.933333, 46.666667, 90.798348, 105.214286, 8.216524, 12.758566),
    ("ZIG", 30): (6.8, 46.666667, 90.650343, 105.0, 8.136752, 12.694882),
    ("FLAT", 30): (0.0, 100.0, 86.512567, 100.0, 7.977208, 12.220957),
    ("UP", 30): (2.0, 100.0, 108.731261, 123.5, 8.376068, 18.09123),
    ("DOWN", 30): (2.0, 0.0, 64.293873, 76.5, 7.578348, 6.350683),
}


def test_classic_indicators(series):
    got = _values(indicators.indicator_frame(series),
                  ["atr", "rsi", "ema", "sma", "macd", "macd_last"])
    for k, v in CLASSIC.items():
        assert got[k] == v, k


def test_gate_and_suppressed(series):
    kept = indicators.indicator_table(series).groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in kept} == {"UP": 4, "ZIG": 4}
    held = indicators.suppressed_rows(series).groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in held} == {"FLAT": 4, "DOWN": 4}


def test_standard_indicators(series):
    df = indicators.standard_values(indicators.with_series_inputs(
        indicators.prepare_series(series)))
    got = _values(df.where(F.col("n") == 30), ["atr", "rsi", "ema", "macd"])
    assert got == {("ZIG", 30): (6.928571, 49.295775, 105.351645, 0.229506),
                   ("FLAT", 30): (0.0, 100.0, 100.0, 0.0),
                   ("UP", 30): (2.0, 100.0, 124.511557, 5.259225),
                   ("DOWN", 30): (2.0, 0.0, 75.488443, -5.259225)}


def test_periods_below_one_fail(series):
    with pytest.raises(ValueError):
        indicators.custom_periods(series, p_sma=0)
