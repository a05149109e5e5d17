"""Named batch jobs over a folder of stored tables.

Each function takes ``(spark, base_dir)`` plus keyword parameters with the
documented defaults, reads the tables it needs from ``base_dir`` and returns
a DataFrame. Jobs that maintain tables write them under a fresh folder in the
session's checkpoint root and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.keys import arrival_key
from barforge.operators import audits, candles, context, indicators, ingest, replay, store
from barforge.operators.validation import complete_trades, valid_trades
from barforge.plans import repairs, tables, warehouse, writers
from barforge.session import scratch_path, use_utc
from barforge.sources import read_table

DEFAULT_WIDTHS = candles.DEFAULT_WIDTHS


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "trades")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_trades(_trades(spark, base_dir))


def _candles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "candles")


# --- candles from trades ---------------------------------------------------

def ohlcv_candles(spark: SparkSession, base_dir: str, width: int = 3600) -> DataFrame:
    """OHLCV candles of one width per symbol; open/close by arrival order."""
    return candles.ohlcv(_valid(spark, base_dir), width)


def ohlcv_candles_event_order(spark: SparkSession, base_dir: str,
                              width: int = 3600) -> DataFrame:
    """OHLCV candles whose open and close follow event time, then arrival."""
    return candles.ohlcv_event_order(_valid(spark, base_dir), width)


def multi_frame_candles(spark: SparkSession, base_dir: str,
                        widths: tuple[int, ...] = DEFAULT_WIDTHS) -> DataFrame:
    """Candles at 1 m, 1 h, 4 h and 1 d from one pass over the trades."""
    return candles.multi_frame(_valid(spark, base_dir), widths)


def ohlcv_candles_by_key(spark: SparkSession, base_dir: str, width: int = 3600) -> DataFrame:
    """Candles grouped by message key, merging 'A/B' with 'A-B'."""
    return candles.ohlcv_by_key(_valid(spark, base_dir), width)


def closed_candle_replay(spark: SparkSession, base_dir: str, width: int = 3600) -> DataFrame:
    """Candles the consumer would emit: late trades dropped, open windows withheld."""
    complete = complete_trades(_trades(spark, base_dir))
    return replay.closed_candles(valid_trades(complete), width, with_copies=complete)


def late_trade_drops(spark: SparkSession, base_dir: str, width: int = 3600) -> DataFrame:
    """Trades the consumer drops as late, with the window already open."""
    complete = complete_trades(_trades(spark, base_dir))
    late = replay.late_trades(valid_trades(complete), width, with_copies=complete)
    return late.select("seq", "product_id", "timestamp_ms", "window_start", "open_window")


def open_windows_at_stop(spark: SparkSession, base_dir: str, width: int = 3600) -> DataFrame:
    """Each symbol's still-open candle when the log ends."""
    complete = complete_trades(_trades(spark, base_dir)).drop("received_at")
    return replay.open_windows(complete, width)


# --- trade log ---------------------------------------------------------------

def subscribed_symbols(spark: SparkSession, base_dir: str,
                       symbols: tuple[str, ...] = ("KORU/USD",)) -> DataFrame:
    """Valid trades of the listed symbols, exact spelling only.

    The symbol filter runs before deduplication so it reaches the scan.
    """
    t = _trades(spark, base_dir).where(F.col("product_id").isin(list(symbols)))
    return valid_trades(t)


def trade_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct trade with a ``valid`` flag (no range checks).

    Valid and quarantined trades are written apart under a fresh folder and
    returned as read back.
    """
    path = scratch_path(spark, "trade_validation")
    tables.validate_trade_log(_trades(spark, base_dir), path)
    return spark.read.parquet(path).select(
        "seq", "product_id", "price", "quantity", "timestamp_ms",
        F.col("valid").cast("boolean").alias("valid"))


def trade_message_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trades as keyed JSON topic messages."""
    return ingest.to_messages(_valid(spark, base_dir)).select("seq", "key", "value")


def trade_message_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trades encoded as messages and decoded again, unchanged."""
    return ingest.roundtrip(_valid(spark, base_dir))


def key_partition_assignment(spark: SparkSession, base_dir: str,
                             partitions: int = 12) -> DataFrame:
    """Each message key's partition and message count."""
    return ingest.key_partitions(_valid(spark, base_dir), partitions)


def key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys shared by several symbol spellings."""
    return audits.key_collisions(_valid(spark, base_dir))


def redelivered_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades delivered more than once, with their copy count."""
    return audits.redelivered(_trades(spark, base_dir))


def arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol arrival-lag quantiles, to size a streaming lateness allowance."""
    valid = valid_trades(_trades(spark, base_dir),
                         ["product_id", "timestamp_ms", "received_at"])
    return audits.arrival_lag_quantiles(valid)


# --- feed frames and topic messages --------------------------------------

def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "feed_frames")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "trade_messages")


def frame_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trades from raw feed frames, one per trade object."""
    return ingest.decode_frames(_frames(spark, base_dir))[0]


def frame_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw frames that are neither heartbeats nor well-formed trade frames."""
    return ingest.decode_frames(_frames(spark, base_dir))[1]


def trade_message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trades from topic messages, each log position once."""
    return ingest.decode_messages(_messages(spark, base_dir))[0]


def trade_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages that do not decode into a complete trade."""
    return ingest.decode_messages(_messages(spark, base_dir))[1]


def frame_ingest(spark: SparkSession, base_dir: str, partitions: int = 12) -> DataFrame:
    """Landed frames to keyed trade messages, rejected frames quarantined.

    Frames are parsed once; messages (each key in one partition) and the
    quarantine are written under a fresh folder, and the messages are
    returned as read back.
    """
    from barforge.plans.ingest_jobs import ingest_frames, read_messages
    out = scratch_path(spark, "frame_ingest")
    ingest_frames(_frames(spark, base_dir), out, partitions)
    return read_messages(spark, out)


# --- candle store ----------------------------------------------------------

def candle_read_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored candles, one row per key, last insert winning."""
    return store.read_dedup(_candles(spark, base_dir))


def candle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored candles per series."""
    return store.candle_counts(_candles(spark, base_dir))


def latest_candles(spark: SparkSession, base_dir: str, n: int = 26) -> DataFrame:
    """The newest ``n`` stored candles of every series."""
    return store.latest_candles(_candles(spark, base_dir), n)


def series_slice(spark: SparkSession, base_dir: str, symbol: str = "KORU/USD",
                 time_frame: int = 3600, start: str = "2025-02-03 00:00:00",
                 end: str = "2025-04-28 00:00:00") -> DataFrame:
    """One series between two times, with each candle's series position."""
    return store.series_slice(_candles(spark, base_dir), symbol, time_frame, start, end)


def candle_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written more than once, and whether the winner changed values."""
    return store.revisions(_candles(spark, base_dir))


def candle_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the candle table by month; returns the written table."""
    path = scratch_path(spark, "candle_compaction")
    tables.compact_candles(_candles(spark, base_dir), path)
    return tables.read_candle_table(spark, path)


def candle_upsert(spark: SparkSession, base_dir: str,
                  widths: tuple[int, ...] = DEFAULT_WIDTHS) -> DataFrame:
    """Merge candles rebuilt from the trades into the stored table.

    The stored table is first compacted into a fresh folder; the upsert then
    rewrites only the months that receive new candles.
    """
    path = scratch_path(spark, "candle_upsert")
    stored = _candles(spark, base_dir)
    tables.compact_candles(stored, path)
    fresh = candles.multi_frame(_valid(spark, base_dir), widths)
    tables.upsert_candles(spark, fresh, path)
    return tables.read_candle_table(spark, path)


# --- indicators ------------------------------------------------------------

def true_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """True range of every stored candle against the previous close."""
    return indicators.true_range(_candles(spark, base_dir))


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close change, gain and loss of every stored candle."""
    return indicators.price_changes(_candles(spark, base_dir))


def atr_14(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATR(14) as historically computed: the mean of 15 true ranges."""
    return indicators.single_indicator(_candles(spark, base_dir), "atr_14")


def rsi_14(spark: SparkSession, base_dir: str) -> DataFrame:
    """RSI(14) with simple means over 15 changes."""
    return indicators.single_indicator(_candles(spark, base_dir), "rsi_14")


def sma_14(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the last 14 closes."""
    return indicators.single_indicator(_candles(spark, base_dir), "sma_14")


def ema_14(spark: SparkSession, base_dir: str) -> DataFrame:
    """EMA(14) as a decayed sum of the last 14 closes started from 0."""
    return indicators.single_indicator(_candles(spark, base_dir), "ema_14")


def macd_first_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD 12/26 read at the oldest of its 26 rows."""
    return indicators.single_indicator(_candles(spark, base_dir), "macd_first_row")


def macd_last_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD 12/26 read at the newest row."""
    return indicators.single_indicator(_candles(spark, base_dir), "macd_last_row")


def indicator_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gated indicator table over the stored candles."""
    return indicators.indicator_table(_candles(spark, base_dir))


def indicator_table_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Textbook indicator table, every warmed-up candle."""
    return indicators.indicator_table_standard(_candles(spark, base_dir))


def indicator_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current indicators of every series as of its newest candle."""
    return indicators.snapshot(_candles(spark, base_dir))


def series_warmup_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle count and indicator readiness of every series."""
    return indicators.warmup_status(_candles(spark, base_dir))


def indicator_custom_periods(spark: SparkSession, base_dir: str, p_atr: int = 7,
                             p_rsi: int = 7, p_sma: int = 50, p_ema: int = 20,
                             fast: int = 5, slow: int = 35) -> DataFrame:
    """The five indicators with chosen periods."""
    return indicators.custom_periods(_candles(spark, base_dir), p_atr, p_rsi, p_sma,
                                     p_ema, fast, slow)


def suppressed_indicator_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warmed-up candles the zero gate withholds."""
    return indicators.suppressed_rows(_candles(spark, base_dir))


def indicator_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the gated indicator rows, then replay the same batch.

    The table is read back with each key once: a replayed batch adds nothing.
    """
    path = scratch_path(spark, "indicator_append")
    rows = indicators.indicator_table(_candles(spark, base_dir))
    key = ["symbol", "time_frame", "time"]
    tables.append_batch(rows, path, 0, key)
    tables.append_batch(rows, path, 0, key)
    return tables.read_latest(spark, path, key + ["yyyymm"]).select(
        "time", "symbol", "time_frame", "atr_14", "rsi_14", "ema_14", "sma_14",
        "macd", "yyyymm")


# --- signals, executions, positions ----------------------------------------

def signals_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate signal records and append them; repeats are kept."""
    use_utc(spark)
    out = scratch_path(spark, "signals")
    tables.append_records(read_table(spark, base_dir, "signal_records"),
                          f"{out}/signals", f"{out}/quarantine", ["symbol", "time", "signal_id"])
    return spark.read.parquet(f"{out}/signals").select(
        "signal_id", "time", "symbol", "type", "intended_notional", "intended_price",
        "drop_from_anchor_pct", "atr_at_signal", "config_version", "yyyymm")


def executions_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate execution records and append them; repeats are kept."""
    use_utc(spark)
    out = scratch_path(spark, "executions")
    tables.append_records(read_table(spark, base_dir, "execution_records"),
                          f"{out}/executions", f"{out}/quarantine",
                          ["symbol", "time", "order_id", "exec_id"])
    return spark.read.parquet(f"{out}/executions").select(
        "exec_id", "order_id", "time", "symbol", "side", "fill_px", "fill_qty",
        "fee_usd", "yyyymm")


def positions_daily_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each date's latest position snapshot; loading twice changes nothing."""
    use_utc(spark)
    path = scratch_path(spark, "positions_daily")
    records = read_table(spark, base_dir, "position_records")
    tables.upsert_positions(spark, records, path)
    tables.upsert_positions(spark, records, path)
    return spark.read.parquet(path).select(
        "date", "btc_qty", "avg_cost", "cash_usd", "last_dca_anchor_px", "yyyymm")


def late_segment_merge(spark: SparkSession, base_dir: str, late: Column | None = None,
                       widths: tuple[int, ...] = DEFAULT_WIDTHS) -> DataFrame:
    """Merge messages that landed late (by default those of each hour's first ten minutes) into stored candles.

    The tables start with the candles and indicators of all other messages. Returns the changed candles.
    """
    use_utc(spark)
    late = F.minute("msg_ts") < 10 if late is None else late
    messages, _ = ingest.decode_messages(read_table(spark, base_dir, "trade_messages"))
    trades = messages.select("product_id", "price", "quantity", "timestamp_ms", late.alias("late"), arrival_key(
        [F.unix_micros("msg_ts"), F.col("msg_partition"), F.col("msg_offset")]).alias("seq"))
    path = scratch_path(spark, "late_segment")
    before = replay.closed_candles(trades.where("not late"), widths)
    writers.write_replace(before, f"{path}/candles", ["symbol", "time_frame", "time"])
    writers.write_replace(indicators.indicator_table(before, version=None),
                          f"{path}/indicators", ["symbol", "time_frame", "time"])
    return repairs.merge_late_segment(spark, trades, F.col("late"), f"{path}/candles", f"{path}/indicators", widths)


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all five tables of a new database by name, twice, and report their months."""
    use_utc(spark)
    location = scratch_path(spark, "warehouse")
    database = "market_" + location[-12:]
    for _ in range(2):
        warehouse.load(spark, database, location, *(read_table(spark, base_dir, name) for name in (
            "candles", "signal_records", "execution_records", "position_records")))
    return warehouse.months(spark, database)


def order_fill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order fill count, quantity, average price, fees and span."""
    use_utc(spark)
    return audits.order_fill_summary(read_table(spark, base_dir, "execution_records"))


def signal_indicator_context(spark: SparkSession, base_dir: str, width: int = 3600) -> DataFrame:
    """Every signal with the indicators known when it was raised."""
    stored = _candles(spark, base_dir).where(F.col("time_frame") == int(width))
    return context.signal_context(read_table(spark, base_dir, "signal_records"),
                                  indicators.indicator_table(stored), width)


# --- repairs -----------------------------------------------------------------

def quarantine_recovery(spark: SparkSession, base_dir: str, partitions: int = 12) -> DataFrame:
    """Trades recovered from frames that ingest set aside; returns them as written."""
    from barforge.plans.repairs import read_recovered, recover_frames
    out = scratch_path(spark, "quarantine_recovery")
    recover_frames(_frames(spark, base_dir), out, partitions)
    return read_recovered(spark, out)


def late_trade_correction(spark: SparkSession, base_dir: str,
                          widths: tuple[int, ...] = DEFAULT_WIDTHS) -> DataFrame:
    """Rebuild what late trades left wrong; returns the corrected indicator rows."""
    from barforge.plans.repairs import correct_late_trades
    out = scratch_path(spark, "late_trade_correction")
    return correct_late_trades(spark, _valid(spark, base_dir), f"{out}/candles",
                               f"{out}/indicators", widths)


# --- backfills ---------------------------------------------------------------

def trade_backfill(spark: SparkSession, base_dir: str,
                   widths: tuple[int, ...] = DEFAULT_WIDTHS) -> DataFrame:
    """Whole trade log to candle and indicator tables; returns the indicators."""
    from barforge.plans.backfill import backfill_trades
    out = scratch_path(spark, "trade_backfill")
    return backfill_trades(spark, _trades(spark, base_dir), f"{out}/candles",
                           f"{out}/indicators", widths).select(
        "time", "symbol", "time_frame", "atr_14", "rsi_14", "ema_14", "sma_14", "macd")


def frame_backfill(spark: SparkSession, base_dir: str,
                   widths: tuple[int, ...] = DEFAULT_WIDTHS) -> DataFrame:
    """Candles at every width straight from landed frames; returns the candles."""
    from barforge.plans.backfill import backfill_frames
    out = scratch_path(spark, "frame_backfill")
    return backfill_frames(spark, _frames(spark, base_dir), f"{out}/decoded",
                           f"{out}/candles", widths).select(
        "time", "symbol", "time_frame", "open", "high", "low", "close", "volume",
        "num_trades")


def topic_candle_replay(spark: SparkSession, base_dir: str, width: int = 60) -> DataFrame:
    """Backfill from the trade topic under the consumer's window rules.

    Valid messages, each log position once, in arrival order (msg_ts,
    msg_partition, msg_offset): late trades dropped, each symbol's newest
    window withheld. Equals the candles the streaming consumer emits, so a
    lost candle table can be rebuilt from the retained topic in one batch.
    """
    trades = ingest.decode_messages(_messages(spark, base_dir))[0]
    return replay.closed_candles(
        trades, width, arrival=arrival_key([F.unix_micros("msg_ts"), F.col("msg_partition"), F.col("msg_offset")]))
