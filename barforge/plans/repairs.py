"""Jobs that repair stored tables: late trades and wrongly rejected frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barforge.functions.codecs import encode_trade_message
from barforge.functions.keys import message_key, partition_for_key
from barforge.operators import corrections, indicators, recovery
from barforge.operators.joins import join_checked
from barforge.plans import tables, writers
from barforge.session import checkpoint_root
from barforge.sources.schemas import CANDLE_RECORD, INDICATOR_RECORD

KEY = ["symbol", "time_frame", "time"]
RECOVERED = ("frame_no long, pos int, product_id string, price double, quantity double, timestamp_ms long, "
             "element string, key string, value string, recovered boolean, partition int")


def correct_late_trades(spark: SparkSession, trades: DataFrame, candle_path: str,
                        indicator_path: str, widths: tuple[int, ...],
                        batch_id: int = 1) -> DataFrame:
    """Upsert candles rebuilt with their late trades and correct the indicators.

    Corrections are a batch of the indicator table: the newest batch wins a key,
    and a row of nulls removes what was there (read with
    :func:`read_corrected`). The same batch written again changes nothing, and
    months without affected candles are not touched.
    """
    checkpoint_root(spark)
    candles = corrections.complete_candles(trades, widths).checkpoint()
    tables.upsert_candles(spark, candles.where("late").drop("late"), candle_path)
    rows = corrections.corrected_indicators(candles)
    tables.append_batch(rows, indicator_path, batch_id, KEY)
    return writers.read_table(spark, indicator_path, writers.with_month(rows).withColumn(
        writers.BATCH, F.lit(0).cast("bigint")).schema).where(
        F.col(writers.BATCH) == batch_id).select(*rows.columns)


def read_corrected(spark: SparkSession, indicator_path: str) -> DataFrame:
    """The indicator table with its corrections applied."""
    return tables.read_latest(spark, indicator_path, [*KEY, writers.MONTH]).where(
        F.col("atr_14").isNotNull())


def _stored(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """A table that may still be empty."""
    return writers.read_table(spark, path, StructType([*record.fields, StructField(writers.MONTH, IntegerType())]))


def apply_changes(spark: SparkSession, path: str, record: StructType, changes: DataFrame) -> None:
    """Upsert and delete candles or indicator rows by key; months without changes stay as they are."""
    checkpoint_root(spark)
    changes = writers.with_month(changes).checkpoint()
    months = [r.yyyymm for r in changes.select(writers.MONTH).distinct().collect()]
    stored = _stored(spark, path, record)
    merged = stored.where(F.col(writers.MONTH).isin(months)).join(changes, KEY, "left_anti").unionByName(
        changes.where("action = 'upsert'").select(*stored.columns)).checkpoint()
    writers.write_replace(merged, path, KEY)
    left = {r.yyyymm for r in merged.select(writers.MONTH).distinct().collect()}
    for month in set(months) - left:  # a month without rows is not replaced by the write above
        merged.limit(0).drop(writers.MONTH).write.mode("overwrite").parquet(f"{path}/{writers.MONTH}={month}")


def merge_late_segment(spark: SparkSession, trades: DataFrame, late: Column, candle_path: str,
                       indicator_path: str, widths: tuple[int, ...]) -> DataFrame:
    """Put trades that landed late into the stored candles, as if they had arrived in order.

    ``trades`` holds the whole log, each trade once, ordered by ``seq``; ``late`` marks those
    that the tables lack. Only symbols with late trades are replayed. Indicator rows that
    depend on changed candles are replaced or removed. Returns the changed candles.
    """
    checkpoint_root(spark)
    symbols = trades.where(late).select("product_id").distinct()
    touched = join_checked(trades, symbols, ["product_id"], "left_semi")
    changes = corrections.changed_candles(touched, late, widths).checkpoint()
    apply_changes(spark, candle_path, CANDLE_RECORD, changes)
    series = symbols.withColumnRenamed("product_id", "symbol")
    fresh = indicators.indicator_table(_stored(spark, candle_path, CANDLE_RECORD).join(series, "symbol", "left_semi"),
                                       version=None)
    held = _stored(spark, indicator_path, INDICATOR_RECORD).join(series, "symbol", "left_semi").select(*fresh.columns)
    gone = held.join(fresh, KEY, "left_anti").withColumn("action", F.lit("delete"))
    apply_changes(spark, indicator_path, INDICATOR_RECORD, fresh.exceptAll(held).withColumn("action", F.lit("upsert")).unionByName(gone))
    return changes


def recover_frames(frames: DataFrame, path: str, partitions: int = 12) -> None:
    """Write recovered trades as keyed messages, and skipped elements apart from them."""
    key = F.when(F.col("recovered"), message_key(F.col("product_id")))
    rows = recovery.set_aside_elements(frames).select(
        "*", key.alias("key"), F.when(F.col("recovered"), encode_trade_message(
            F.col("product_id"), F.col("quantity"), F.col("price"), F.col("timestamp_ms"))).alias("value"))
    (rows.withColumn("partition", F.coalesce(partition_for_key(F.col("key"), partitions), F.lit(0)))
     .write.partitionBy("recovered", "partition").parquet(path))


def read_recovered(spark: SparkSession, path: str) -> DataFrame:
    """The recovered trades, typed."""
    return spark.read.schema(RECOVERED).parquet(path).where("recovered").select(
        "frame_no", "pos", "product_id", "price", "quantity", "timestamp_ms")
