"""Laws of the jobs on generated trade logs and candle series."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barforge.operators import candles, indicators, replay, store
from barforge.operators.validation import valid_trades
from barforge.sources.schemas import CANDLES, TRADES
from tests.helpers import assert_same, rows

BASE_MS = 1704067200000
T0 = datetime(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

trade = st.tuples(st.sampled_from(["A/USD", "A-USD", "b/usd", "B/USD "]),
                  st.integers(0, 4 * 3600 * 1000), st.floats(0.5, 200, allow_nan=False),
                  st.floats(0, 10, allow_nan=False))
logs = st.lists(trade, min_size=1, max_size=60)


def _trades(spark, log, copies=3):
    rows = [(i + 1, s, p, q, BASE_MS + off, T0) for i, (s, off, p, q) in enumerate(log)]
    rows += rows[:copies]  # re-delivered copies
    return spark.createDataFrame(rows, TRADES)


@SETTINGS
@given(log=logs)
def test_candle_laws(spark, log):
    valid = valid_trades(_trades(spark, log))
    multi = candles.multi_frame(valid).collect()
    for r in multi:
        assert r["low"] <= r["open"] <= r["high"] and r["low"] <= r["close"] <= r["high"]
    totals = {}
    for r in multi:
        totals.setdefault((r["symbol"], r["time_frame"]), [0.0, 0])
        totals[(r["symbol"], r["time_frame"])][0] += r["volume"]
        totals[(r["symbol"], r["time_frame"])][1] += r["num_trades"]
    for sym in {s for s, _ in totals}:
        counts = {totals[(sym, w)][1] for w in candles.DEFAULT_WIDTHS}
        assert counts == {sum(1 for s, *_ in log if s == sym)}
    # Sums of doubles depend on the order Spark adds them, so volumes are
    # compared with a tolerance; every other field must match exactly.
    shuffled = candles.multi_frame(valid.repartition(5))
    assert_same(rows(shuffled), rows(candles.multi_frame(valid)),
                ["symbol", "time_frame", "time"])


@SETTINGS
@given(log=logs)
def test_replay_laws(spark, log):
    valid = valid_trades(_trades(spark, log))
    tagged = replay.tag_trades(valid, 600)
    late = {r["seq"] for r in replay.late_trades(valid, 600).collect()}
    assert late == {r["seq"] for r in tagged.where("_late").collect()}
    for r in replay.late_trades(valid, 600).collect():
        assert r["window_start"] < r["open_window"]
    closed = replay.closed_candles(valid, 600).collect()
    still_open = replay.open_windows(valid, 600).collect()
    kept = len(log) - len(late)
    assert sum(r["num_trades"] for r in closed) + sum(r["num_trades"] for r in still_open) == kept
    assert len(still_open) == len({s for s, *_ in log})


def _series(spark, closes):
    rows = [(T0 + timedelta(minutes=i), "S", 60, c, c + 1, c - 1, c, 1.0, 1, T0)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, CANDLES)


@SETTINGS
@given(closes=st.lists(st.floats(1, 100, allow_nan=False), min_size=28, max_size=40),
       extra=st.floats(1, 100, allow_nan=False))
def test_indicator_laws(spark, closes, extra):
    before = {r["time"]: tuple(r) for r in indicators.indicator_frame(
        _series(spark, closes)).select("time", "atr", "rsi", "ema", "sma", "macd").collect()}
    after = {r["time"]: tuple(r) for r in indicators.indicator_frame(
        _series(spark, closes + [extra])).select("time", "atr", "rsi", "ema", "sma",
                                                 "macd").collect()}
    assert all(after[t] == v for t, v in before.items())
    for v in after.values():
        assert v[2] is None or 0 <= v[2] <= 100
    candles_df = _series(spark, closes)
    kept = indicators.indicator_table(candles_df).count()
    held = indicators.suppressed_rows(candles_df).count()
    assert kept + held == len(closes) - 26


@SETTINGS
@given(closes=st.lists(st.floats(1, 100, allow_nan=False), min_size=1, max_size=10))
def test_compaction_is_idempotent(spark, closes):
    once = store.compacted(_series(spark, closes))
    again = store.compacted(once.drop("yyyymm").withColumn("inserted_at", F.lit(T0)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
