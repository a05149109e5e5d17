"""Candles stored before a stream started, read only as far back as indicators look.

They form a batch of the stream's candle table before its first, so a candle that the
stream closes wins its key. A small table beside them counts the candles of every series
and month. A stream keeps its own last candles in its state, so of the stored ones a
micro-batch reads a few months, and none once a series has closed enough of its own after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import yyyymm
from barforge.operators.store import KEY, SERIES, VALUES, latest_versions
from barforge.plans import writers
from barforge.plans.writers import BATCH, MONTH

SEED = -1  # batch id of candles stored before the stream
LOOKBACK = 26


class StoredHistory:
    """The stored candles under ``out_dir/candles`` and their counts in ``out_dir/stored_months``."""

    def __init__(self, out_dir: str):
        self.candles = f"{out_dir}/candles"
        self.counts = f"{out_dir}/stored_months"

    def seed(self, stored: DataFrame) -> None:
        """Put the stored candles before the stream's, unless that was done already."""
        if writers.try_read(stored.sparkSession, self.counts) is not None:
            return
        first = latest_versions(stored, KEY, "inserted_at").select(
            "time", *SERIES, *VALUES, F.lit(None).cast("bigint").alias("n"))
        writers.write_batch(first, self.candles, SEED, KEY)
        # Written last, the counts also tell that all candles are there.
        counts = writers.with_month(stored.select(*KEY).distinct()).groupBy(*SERIES, MONTH).agg(
            F.count(F.lit(1)).alias("candles"))
        counts.write.mode("overwrite").parquet(self.counts)

    def _months(self, own: DataFrame, closed: DataFrame) -> list[int]:
        """Months of the stored candles among or just before a batch's, over all its series.

        A series goes back to the oldest of its own last ``LOOKBACK`` candles. While it has
        fewer, it goes back until the months before the batch hold that many stored ones.
        """
        batch = closed.groupBy(*SERIES).agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
        reach = own.join(batch, SERIES).groupBy(*SERIES, "_first", "_last").agg(
            F.count_if(F.col("time") < F.col("_first")).alias("_own"), F.min("time").alias("_oldest"))
        later = (Window.partitionBy(*SERIES).orderBy(F.desc(MONTH))
                 .rowsBetween(Window.unboundedPreceding, -1))
        before_batch = F.when(F.col(MONTH) < yyyymm(F.col("_first")), F.col("candles"))
        counted = (own.sparkSession.read.parquet(self.counts).join(reach, SERIES)
                   .where(F.col(MONTH) <= yyyymm(F.col("_last")))
                   .withColumn("_between", F.coalesce(F.sum(before_batch).over(later), F.lit(0))))
        wanted = counted.where(F.when(F.col("_own") >= LOOKBACK, F.col(MONTH) >= yyyymm(F.col("_oldest")))
                               .otherwise(F.col("_between") < LOOKBACK))
        return sorted(row[MONTH] for row in wanted.select(MONTH).distinct().collect())

    def read(self, own: DataFrame, closed: DataFrame) -> DataFrame | None:
        """Stored candles of the months that the indicators of ``closed`` need; None if they need none.

        ``own`` are the stream's candles: those of the batch and the last ``LOOKBACK`` before them.
        """
        months = self._months(own, closed)
        if not months:
            return None
        return own.sparkSession.read.option("basePath", self.candles).parquet(
            *[f"{self.candles}/{MONTH}={month}/{BATCH}={SEED}" for month in months])

    def continued(self, own: DataFrame, closed: DataFrame) -> DataFrame:
        """The batch's candles with those before and between them, whoever stored them.

        ``n`` counts from the oldest candle kept, which is enough to tell whether
        ``LOOKBACK`` candles come before.
        """
        columns = ["time", *SERIES, "open", "high", "low", "close"]
        stored = self.read(own, closed)
        if stored is None:
            return own
        bounds = closed.groupBy(*SERIES).agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
        both = own.select(*columns, F.lit(0).alias("_batch")).unionByName(
            stored.select(*columns, F.lit(SEED).alias("_batch")))
        near = latest_versions(both.join(bounds, SERIES).where(F.col("time") <= F.col("_last")), KEY, "_batch")
        newest = Window.partitionBy(*SERIES).orderBy(F.desc("time"))
        before = (near.where(F.col("time") < F.col("_first")).withColumn("_back", F.row_number().over(newest))
                  .where(F.col("_back") <= LOOKBACK).drop("_back"))
        tail = before.unionByName(near.where(F.col("time") >= F.col("_first")))
        return tail.select(*columns, F.row_number().over(
            Window.partitionBy(*SERIES).orderBy("time")).cast("bigint").alias("n"))
