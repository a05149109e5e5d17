"""Every job with a DuckDB statement returns the same rows as the statement."""

import pytest

from barforge.plans import queries
from barforge.plans.expected_sql import EXPECTED
from tests.helpers import assert_same, duck, rows

CANDLE_KEY = ["symbol", "time_frame", "time"]
KEYS = {
    "ohlcv_candles": CANDLE_KEY,
    "ohlcv_candles_event_order": CANDLE_KEY,
    "multi_frame_candles": CANDLE_KEY,
    "ohlcv_candles_by_key": ["key", "time_frame", "time"],
    "closed_candle_replay": CANDLE_KEY,
    "open_windows_at_stop": ["symbol"],
    "late_trade_drops": ["seq"],
    "subscribed_symbols": ["seq"],
    "trade_validation": ["seq"],
    "trade_message_roundtrip": ["seq"],
    "key_collisions": ["key"],
    "redelivered_trades": ["seq"],
    "order_fill_summary": ["order_id"],
    "candle_read_dedup": CANDLE_KEY,
    "candle_counts": ["symbol", "time_frame"],
    "latest_candles": CANDLE_KEY,
    "series_slice": ["time"],
    "candle_revisions": CANDLE_KEY,
    "candle_compaction": CANDLE_KEY,
    "series_warmup_status": ["symbol", "time_frame"],
    "indicator_snapshot": ["symbol", "time_frame"],
    "signals_append": None,
    "executions_append": None,
    "positions_daily_upsert": ["date"],
    "trade_message_decode": ["msg_partition", "msg_offset"],
    "trade_message_rejects": ["msg_partition", "msg_offset"],
    "frame_decode": ["frame_no", "pos"],
    "frame_rejects": ["frame_no"],
    "signal_indicator_context": ["signal_id"],
    "quarantine_recovery": ["frame_no", "pos"],
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_statement(spark, data_dir, name, folder):
    base = data_dir / folder
    actual = rows(getattr(queries, name)(spark, str(base)))
    expected = duck(base, EXPECTED[name])
    assert_same(actual, expected, KEYS.get(name, CANDLE_KEY))
