"""Series cut into many small chunks give the same indicators as whole series."""

import pytest

from barforge.operators import indicators
from barforge.plans import queries
from tests.helpers import assert_same, rows

JOBS = ["true_range", "price_changes", "atr_14", "rsi_14", "sma_14", "ema_14",
        "macd_first_row", "macd_last_row", "indicator_table", "indicator_table_standard",
        "indicator_snapshot", "indicator_custom_periods", "suppressed_indicator_rows",
        "trade_backfill"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_small_chunks_change_nothing(spark, data_dir, folder, monkeypatch):
    base = str(data_dir / folder)
    whole = {name: rows(getattr(queries, name)(spark, base)) for name in JOBS}
    monkeypatch.setattr(indicators, "CHUNK_ROWS", 4)
    for name in JOBS:
        cut = rows(getattr(queries, name)(spark, base))
        key = ["symbol", "time_frame"] + ([] if name == "indicator_snapshot" else ["time"])
        assert_same(cut, whole[name], key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_small_mark_chunks_change_nothing(spark, data_dir, folder, monkeypatch):
    from barforge.operators import replay
    base = str(data_dir / folder)
    names = ["closed_candle_replay", "late_trade_drops", "topic_candle_replay"]
    whole = {name: rows(getattr(queries, name)(spark, base, width=60)) for name in names}
    monkeypatch.setattr(replay, "MARK_CHUNK", 3)
    for name in names:
        cut = rows(getattr(queries, name)(spark, base, width=60))
        key = ["seq"] if name == "late_trade_drops" else ["symbol", "time_frame", "time"]
        assert_same(cut, whole[name], key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_salted_late_trades_change_nothing(spark, data_dir, folder, monkeypatch):
    from barforge.operators import replay
    base = str(data_dir / folder)
    whole = rows(queries.late_trade_drops(spark, base, width=60))
    monkeypatch.setattr(replay, "LATE_PER_TASK", 2)
    salted = rows(queries.late_trade_drops(spark, base, width=60))
    assert len(whole) > 0
    assert_same(salted, whole, ["seq"])
