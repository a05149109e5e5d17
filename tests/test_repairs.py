"""Recovered trades, corrected late trades and signal context on small made-up rows."""

import datetime as dt
import json

from barforge.operators.context import signal_context
from barforge.operators.recovery import set_aside_elements
from barforge.plans import repairs, tables


def test_each_element_of_a_rejected_frame_is_judged_alone(spark):
    def trade(**changes):
        return {"symbol": "A/B", "price": 1.5, "qty": "2", "timestamp": "2025-03-01T00:00:00.001999Z"} | changes

    data = [trade(), trade(timestamp="2025-03-01T01:00:00.001+01:00"), trade(timestamp="2025-03-01T01:00:00+01"),
            trade(timestamp="2025-02-28T22:30:00-0130"), trade(symbol=5), trade(qty=None), "text", None, 7, [trade()]]
    frames = [(1, json.dumps({"data": data})), (2, json.dumps({"data": [trade()], "note": "heartbeat"})),
              (3, json.dumps({"data": [trade()]})), (4, '{"channel":"heartbeat"}'), (5, '{"data":{}}'), (6, ""),
              (1, json.dumps({"data": data}))]
    table = spark.createDataFrame([(n, None, v) for n, v in frames], "frame_no long, received_at timestamp, value string")
    got = {(r.frame_no, r.pos): r for r in set_aside_elements(table).collect()}
    start = 1740787200000
    assert {k: r.timestamp_ms - start for k, r in got.items() if r.recovered} == {
        (1, 0): 1, (1, 1): 1, (1, 2): 0, (1, 3): 0, (2, 0): 1}
    assert len(got) == len(data) + 1


def test_corrections_replace_indicator_rows_once(spark, tmp_path):
    trades = [(i, "A/B", 10.0 + i % 7, 1.0, i * 60_000) for i in range(40)] + [(99, "A/B", 50.0, 1.0, 30 * 60_000)]
    table = spark.createDataFrame(trades, "seq long, product_id string, price double, quantity double, timestamp_ms long")
    candles, indicators = f"{tmp_path}/candles", f"{tmp_path}/indicators"

    def run():
        rows = repairs.correct_late_trades(spark, table, candles, indicators, (60,))
        return sorted(map(tuple, rows.collect())), sorted(map(tuple, tables.read_candle_table(spark, candles).collect()))

    rows, rebuilt = run()
    assert [r[0].minute for r in rows] == list(range(30, 39))  # the newest window is open
    assert [(c[0].minute, c[4], c[8]) for c in rebuilt] == [(30, 50.0, 2)]
    assert run() == (rows, rebuilt)
    assert repairs.read_corrected(spark, indicators).count() == len(rows)


def test_signals_see_only_ended_candles_across_buckets(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [(day + dt.timedelta(hours=h), "A/B", 3600, *[float(h)] * 5) for h in (0, 1, 30)]
    known = spark.createDataFrame(rows, "time timestamp, symbol string, time_frame int, atr_14 double, "
                                        "rsi_14 double, ema_14 double, sma_14 double, macd double")
    at = {"before": 0.5, "edge": 1, "second": 2.5, "days": 29, "last": 500}
    signals = spark.createDataFrame(
        [(k, day + dt.timedelta(hours=h), s, "dip_buy", None) for k, h in at.items() for s in ("A/B",)] * 2
        + [("other", day, "C/D", "dip_buy", 1.0)],
        "signal_id string, time timestamp, symbol string, type string, atr_at_signal double")
    for bucket in (3600, 86400, 10 ** 9):
        got = {r.signal_id: r.atr_14 for r in signal_context(signals, known, 3600, bucket).collect()}
        assert got == {"before": None, "edge": 0.0, "second": 1.0, "days": 1.0, "last": 30.0, "other": None}
