"""Ingest jobs: landed feed frames to a keyed trade topic and a quarantine.

Frames are parsed once. Each frame becomes either its trade messages or a
single reject row, and both land in one table partitioned by ``kind``
(``message`` or ``reject``) and then by topic ``partition``:

    <out>/kind=message/partition=P/...   keyed JSON messages, arrival order
    <out>/kind=reject/partition=P/...    rejected frames with text and reason

A key always maps to the same partition. A partition folder holds several
files, each sorted by arrival (frame number, then array position); readers
that need log order sort by those columns. There is no shuffle by partition
before writing, so a hot key never makes one task write its whole partition.
Repeated frames are exact copies and collapse in one map-side ``distinct``; readers
do the same, as a stream may write copies that arrive in different batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.codecs import encode_trade_message
from barforge.functions.keys import message_key, partition_for_key
from barforge.operators import ingest

MESSAGE = "message"
REJECT = "reject"


def decoded_rows(frames: DataFrame, partitions: int = 12) -> DataFrame:
    """One parse of every frame into message rows and reject rows.

    Columns: ``kind``, ``partition``, ``frame_no``, ``pos``, ``product_id``,
    ``price``, ``quantity``, ``timestamp_ms``, ``key``, ``value`` (the message
    JSON, or the frame text for a reject), ``received_at`` and ``reason``.
    """
    classified = ingest.classify_frames(frames)

    def message(t, i):
        return F.struct(
            F.lit(MESSAGE).alias("kind"), i.cast("int").alias("pos"),
            t["product_id"].alias("product_id"), t["price"].alias("price"),
            t["quantity"].alias("quantity"), t["timestamp_ms"].alias("timestamp_ms"),
            message_key(t["product_id"]).alias("key"),
            encode_trade_message(t["product_id"], t["quantity"], t["price"],
                                 t["timestamp_ms"]).alias("value"),
            F.lit(None).cast("string").alias("reason"))

    reject = F.array(F.struct(
        F.lit(REJECT).alias("kind"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("quantity"),
        F.lit(None).cast("bigint").alias("timestamp_ms"),
        F.lit(None).cast("string").alias("key"), F.col("value").alias("value"),
        F.col("reason").alias("reason")))
    rows = classified.select(
        "frame_no", "received_at",
        F.explode(F.when(F.col("reason").isNull(), F.transform("_trades", message))
                  .otherwise(reject)).alias("r"))
    flat = rows.select("frame_no", "received_at", "r.*").distinct()
    spread = F.when(F.col("kind") == MESSAGE, partition_for_key(F.col("key"), partitions)) \
        .otherwise(F.pmod(F.xxhash64("frame_no"), F.lit(partitions)).cast("int"))
    return flat.withColumn("partition", spread)


def write_decoded(frames: DataFrame, path: str, partitions: int = 12) -> None:
    """Decode frames once and write messages and rejects to ``path``."""
    rows = decoded_rows(frames, partitions)
    (rows.sortWithinPartitions("kind", "partition", "frame_no", "pos")
     .write.mode("overwrite").partitionBy("kind", "partition").parquet(path))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Keyed messages of a decoded table: ``frame_no, pos, key, value``."""
    return (spark.read.parquet(path).where(F.col("kind") == MESSAGE)
            .select("frame_no", "pos", "key", "value").distinct())


def read_frame_trades(spark: SparkSession, path: str) -> DataFrame:
    """Typed trades of a decoded table, arrival order ``(frame_no, pos)``."""
    return (spark.read.parquet(path).where(F.col("kind") == MESSAGE)
            .select("frame_no", "pos", "product_id", "price", "quantity", "timestamp_ms").distinct())


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined frames of a decoded table, text unchanged."""
    return (spark.read.parquet(path).where(F.col("kind") == REJECT)
            .select("frame_no", "received_at", "value", "reason").distinct())


def ingest_frames(frames: DataFrame, path: str, partitions: int = 12) -> None:
    """Landed frames to keyed messages and a quarantine, in one pass."""
    write_decoded(frames, path, partitions)
