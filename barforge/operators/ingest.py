"""Feed frames and topic messages: decode, validate, quarantine, encode.

Everything here is narrow (per row) except the deduplication of repeated
frames or log positions, which runs on compact typed rows after decoding.
Repeats are exact copies, so deduplication is a ``distinct`` over the output
row (a hash aggregate combined map-side).
The same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.codecs import (
    decode_frame_trades, decode_trade_message, encode_trade_message,
    parse_frame, trade_complete,
)
from barforge.functions.keys import message_key, partition_for_key

HEARTBEAT = "heartbeat"
MESSAGE_POSITION = ["msg_partition", "msg_offset"]


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column behind a generator, so that later steps read it instead of repeating it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def classify_frames(frames: DataFrame) -> DataFrame:
    """Non-heartbeat frames with their decoded ``_trades`` and a ``reason``.

    ``reason`` is null for an accepted frame (a JSON object whose ``data`` is
    an array of complete trade objects, possibly empty) and a short label
    otherwise. A frame whose text contains 'heartbeat' anywhere is dropped,
    as the feed client does.
    """
    live = frames.where(~F.col("value").contains(HEARTBEAT))
    parsed = _computed_once(live, "_data", parse_frame(F.col("value"))["data"])
    parsed = _computed_once(parsed, "_trades", decode_frame_trades(F.col("_data")))
    accepted = F.col("_data").isNotNull() & F.forall(F.col("_trades"), trade_complete)
    # The text is parsed again only for rejected frames, to name the cause.
    is_object = F.json_object_keys(F.col("value")).isNotNull()
    has_array = F.json_array_length(F.get_json_object(F.col("value"), "$.data")).isNotNull()
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("not a JSON object"))
              .when(~F.coalesce(has_array, F.lit(False)), F.lit("no data array"))
              .when(F.col("_data").isNull(), F.lit("data element is not an object"))
              .otherwise(F.lit("trade missing or invalid field")))
    return parsed.withColumn("reason", reason)


def frame_trades(classified: DataFrame, dedup: bool = True) -> DataFrame:
    """One typed trade per element of each accepted frame, in array order.

    ``(frame_no, pos)`` orders arrivals. Repeated frames count once.
    """
    ok = classified.where(F.col("reason").isNull())
    exploded = ok.select("frame_no", F.posexplode("_trades").alias("pos", "t"))
    trades = exploded.select("frame_no", F.col("pos").cast("int").alias("pos"),
                             "t.product_id", "t.price", "t.quantity", "t.timestamp_ms")
    return trades.distinct() if dedup else trades


def frame_rejects(classified: DataFrame, dedup: bool = True) -> DataFrame:
    """Rejected frames with their text unchanged, for quarantine."""
    rej = classified.where(F.col("reason").isNotNull()).select(
        "frame_no", "received_at", "value", "reason")
    return rej.distinct() if dedup else rej


def decode_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trades, rejected frames) from landed raw frames."""
    classified = classify_frames(frames)
    return frame_trades(classified), frame_rejects(classified)


def to_messages(trades: DataFrame) -> DataFrame:
    """Trades as topic messages: ``key`` from the symbol and a JSON ``value``."""
    return trades.select(
        "*", message_key(F.col("product_id")).alias("key"),
        encode_trade_message(F.col("product_id"), F.col("quantity"), F.col("price"),
                             F.col("timestamp_ms")).alias("value"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded ``_trade`` and a ``reason`` (null when valid)."""
    decoded = _computed_once(messages, "_trade", decode_trade_message(F.col("value")))
    t = F.col("_trade")
    # The value is looked at again only for rejects, to name the cause.
    is_object = F.coalesce(F.json_object_keys(F.col("value")).isNotNull(), F.lit(False))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(t.isNotNull() & trade_complete(t), F.lit(None).cast("string"))
              .when(~is_object, F.lit("not a JSON object"))
              .otherwise(F.lit("missing or invalid member")))
    return decoded.withColumn("reason", reason)


def message_trades(classified: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid messages as typed trades with their log position and time."""
    ok = classified.where(F.col("reason").isNull()).select(
        "msg_partition", "msg_offset", "msg_ts", "_trade.product_id",
        "_trade.quantity", "_trade.price", "_trade.timestamp_ms")
    return ok.distinct() if dedup else ok


def message_rejects(classified: DataFrame, dedup: bool = True) -> DataFrame:
    """Messages that cannot be decoded into a complete trade."""
    rej = classified.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "key", "value", "reason")
    return rej.distinct() if dedup else rej


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trades, rejected messages) from topic records."""
    classified = classify_messages(messages)
    return message_trades(classified), message_rejects(classified)


def roundtrip(valid: DataFrame) -> DataFrame:
    """Encode valid trades as messages and decode them again."""
    encoded = to_messages(valid).select("seq", "key", "value")
    back = encoded.select("seq", decode_trade_message(F.col("value")).alias("t"))
    return back.select("seq", "t.product_id", "t.quantity", "t.price", "t.timestamp_ms")


def key_partitions(valid: DataFrame, partitions: int = 12) -> DataFrame:
    """Per key: its partition (a function of key and count only) and volume."""
    keyed = valid.select(message_key(F.col("product_id")).alias("key"))
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    return per_key.select("key", partition_for_key(F.col("key"), partitions).alias("partition"),
                          "messages")

