"""One explicit schema per record and table; nothing is inferred.

Money and quantities are doubles, epoch times are milliseconds in ``bigint``,
stored times are UTC ``timestamp``. ``time_frame`` is an ``int`` of seconds so
that a daily width (86400) fits.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, VariantType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Trade log: one row per delivered trade message; ``seq`` is arrival order.
TRADES = _struct(
    ("seq", LongType()), ("product_id", StringType()), ("price", DoubleType()),
    ("quantity", DoubleType()), ("timestamp_ms", LongType()),
    ("received_at", TimestampType()))

# Raw feed frames as landed, numbered in arrival order.
FEED_FRAMES = _struct(
    ("frame_no", LongType()), ("received_at", TimestampType()),
    ("value", StringType()))

# Trade topic records as read from the log.
TRADE_MESSAGES = _struct(
    ("msg_offset", LongType()), ("msg_partition", IntegerType()),
    ("msg_ts", TimestampType()), ("key", StringType()), ("value", StringType()))

# Stored candles, one row per insert (a replacing table read with keyed replace).
CANDLES = _struct(
    ("time", TimestampType()), ("symbol", StringType()),
    ("time_frame", IntegerType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", DoubleType()), ("num_trades", LongType()),
    ("inserted_at", TimestampType()))

SIGNAL_RECORDS = _struct(
    ("signal_id", StringType()), ("time", TimestampType()),
    ("symbol", StringType()), ("type", StringType()),
    ("intended_notional", DoubleType()), ("intended_price", DoubleType()),
    ("drop_from_anchor_pct", DoubleType()), ("atr_at_signal", DoubleType()),
    ("config_version", StringType()))

EXECUTION_RECORDS = _struct(
    ("exec_id", StringType()), ("order_id", StringType()),
    ("time", TimestampType()), ("symbol", StringType()), ("side", StringType()),
    ("fill_px", DoubleType()), ("fill_qty", DoubleType()),
    ("fee_usd", DoubleType()))

POSITION_RECORDS = _struct(
    ("date", DateType()), ("btc_qty", DoubleType()), ("avg_cost", DoubleType()),
    ("cash_usd", DoubleType()), ("last_dca_anchor_px", DoubleType()),
    ("recorded_at", TimestampType()))

SCHEMAS: dict[str, StructType] = {
    "trades": TRADES,
    "feed_frames": FEED_FRAMES,
    "trade_messages": TRADE_MESSAGES,
    "candles": CANDLES,
    "signal_records": SIGNAL_RECORDS,
    "execution_records": EXECUTION_RECORDS,
    "position_records": POSITION_RECORDS,
}

# Output records.
CANDLE_COLUMNS = ["time", "symbol", "time_frame", "open", "high", "low",
                  "close", "volume", "num_trades"]
INDICATOR_COLUMNS = ["time", "symbol", "time_frame", "atr_14", "rsi_14",
                     "ema_14", "sma_14", "macd"]

CANDLE_RECORD = _struct(
    ("time", TimestampType()), ("symbol", StringType()),
    ("time_frame", IntegerType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", DoubleType()), ("num_trades", LongType()))

INDICATOR_RECORD = _struct(
    ("time", TimestampType()), ("symbol", StringType()),
    ("time_frame", IntegerType()), ("atr_14", DoubleType()),
    ("rsi_14", DoubleType()), ("ema_14", DoubleType()),
    ("sma_14", DoubleType()), ("macd", DoubleType()))

# A trade decoded from JSON before validation: numbers may arrive as JSON
# numbers or numeric strings, so they are read as text and cast afterwards. The
# symbol must be a JSON string, so it is read as a variant that keeps its type.
FRAME_JSON = StructType([
    StructField("data", ArrayType(StructType([
        StructField("symbol", VariantType()), StructField("price", StringType()),
        StructField("qty", StringType()), StructField("timestamp", StringType()),
    ])))])

ELEMENTS_JSON = StructType([StructField("data", ArrayType(VariantType()))])

MESSAGE_JSON = StructType([
    StructField("product_id", VariantType()), StructField("quantity", StringType()),
    StructField("price", StringType()), StructField("timestamp_ms", LongType())])

BOOLEAN = BooleanType()
