"""Signals with the indicators that were known when they were raised.

An as-of join in time buckets: within a bucket the newest known row is carried
forward to each signal, and a small table of bucket ends supplies signals that
come before their bucket's first row. So no task holds a symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.indicators import REPORTED

BUCKET_SECONDS = 7 * 86400


def signal_context(signals: DataFrame, indicators: DataFrame, width: int,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each signal with its symbol's newest indicator row whose candle had ended.

    ``indicators`` holds rows of one candle width; copies of a signal count once.
    """
    known = indicators.select(
        "symbol", F.timestamp_micros(F.unix_micros("time") + int(width) * 1_000_000).alias("at"),
        F.struct(F.col("time").alias("indicator_time"), *REPORTED).alias("row"))
    raised = signals.select("symbol", F.col("time").alias("at"), F.struct(
        "signal_id", "time", "type", "atr_at_signal").alias("signal")).distinct()
    # A row that becomes known at the very time of a signal counts, so it sorts first.
    events = known.unionByName(raised, allowMissingColumns=True).select(
        "*", F.floor(F.unix_seconds("at") / bucket_seconds).alias("bucket"),
        F.col("signal").isNotNull().alias("is_signal"))
    before = (Window.partitionBy("symbol", "bucket").orderBy("at", "is_signal")
              .rowsBetween(Window.unboundedPreceding, 0))
    earlier = (Window.partitionBy("symbol").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    ends = events.groupBy("symbol", "bucket").agg(
        F.max_by("row", F.when(~F.col("is_signal"), F.col("at"))).alias("end")).select(
        "symbol", "bucket", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    found = events.withColumn("row", F.last("row", ignorenulls=True).over(before)).where("is_signal")
    return found.join(ends, ["symbol", "bucket"]).withColumn("row", F.coalesce("row", "carried")).select(
        "signal.signal_id", "signal.time", "symbol", "signal.type", "signal.atr_at_signal", "row.*")
