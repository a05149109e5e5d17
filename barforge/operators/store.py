"""Reads of the replacing candle store and audits of its versions.

The candle table keeps every insert; rows with the same key
(symbol, time_frame, time) are versions and the one with the latest
``inserted_at`` wins. Reads here apply that rule with hash aggregates
(``max_by``), which combine map-side before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import yyyymm
from barforge.operators.indicators import prepare_series

KEY = ["symbol", "time_frame", "time"]
SERIES = ["symbol", "time_frame"]
VALUES = ["open", "high", "low", "close", "volume", "num_trades"]
FRESH_VERSION = 2**63 - 1


def latest_versions(df: DataFrame, key: list[str] = KEY,
                    version: str = "inserted_at") -> DataFrame:
    """One row per key: the row with the largest ``version``.

    Rows sharing key and version are identical copies, so there is no tie.
    Each column is picked with its own ``max_by``; with fixed-width columns
    the aggregation buffers are fixed-width too, so Spark plans a hash
    aggregate combined map-side, not a sort-based one.
    """
    rest = [c for c in df.columns if c not in key and c != version]
    picked = df.groupBy(*key).agg(*[F.max_by(c, version).alias(c) for c in rest],
                                  F.max(version).alias(version))
    return picked.select(*df.columns)


def read_dedup(candles: DataFrame) -> DataFrame:
    """The candle table as its replacing store shows it once merged."""
    return latest_versions(candles).select(
        "time", "symbol", "time_frame", *VALUES, "inserted_at")


def candle_counts(candles: DataFrame) -> DataFrame:
    """Distinct candle keys per series, with the first and last time."""
    keys = candles.select(*KEY).distinct()
    return keys.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("candles"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


def latest_candles(candles: DataFrame, n: int = 26) -> DataFrame:
    """The ``n`` newest candles of every series, after keyed replace.

    ``dense_rank`` over raw rows ranks distinct times, so the filter
    ``rank <= n`` can be applied per map partition before the shuffle
    (Spark's window group limit); only the survivors are deduplicated.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    newest_first = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    ranked = candles.withColumn("rank", F.dense_rank().over(newest_first))
    top = ranked.where(F.col("rank") <= n)
    return latest_versions(top).select(
        "time", "symbol", "time_frame", *VALUES, F.col("rank").cast("int").alias("rank"))


def series_slice(candles: DataFrame, symbol: str = "KORU/USD",
                 time_frame: int = 3600,
                 start: datetime | str = "2025-02-03 00:00:00",
                 end: datetime | str = "2025-04-28 00:00:00") -> DataFrame:
    """One series between ``start`` (inclusive) and ``end`` (exclusive).

    ``n`` is the position in the whole series, counting earlier candles, so
    only the series filter (not the time filter) reaches the scan.
    """
    one = candles.where((F.col("symbol") == F.lit(symbol))
                        & (F.col("time_frame") == F.lit(time_frame)))
    numbered = prepare_series(one, carry=("volume", "num_trades")).where(~F.col("_halo"))
    return numbered.where((F.col("time") >= _ts(start)) & (F.col("time") < _ts(end))).select(
        "time", *VALUES, F.col("n").cast("int").alias("n"))


def _ts(value: datetime | str) -> Column:
    return F.lit(value).cast("timestamp")


def revisions(candles: DataFrame) -> DataFrame:
    """Keys written at two or more distinct times, and whether values changed.

    ``changed`` compares the latest version with the earliest, null equal to
    null only.
    """
    versions = candles.select(*KEY, *VALUES, "inserted_at").distinct()
    per_key = versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
        *[F.min_by(c, "inserted_at").alias(f"_first_{c}") for c in VALUES],
        *[F.max_by(c, "inserted_at").alias(f"_last_{c}") for c in VALUES])
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"_first_{c}").eqNullSafe(F.col(f"_last_{c}"))
    return per_key.where(F.col("versions") >= 2).select(
        *KEY, "versions", "first_inserted_at", "last_inserted_at",
        (~same).alias("changed"))


def compacted(candles: DataFrame) -> DataFrame:
    """One row per key, last insert winning, missing trade counts as 1."""
    latest = latest_versions(candles)
    return latest.select(
        "time", "symbol", "time_frame", "open", "high", "low", "close", "volume",
        F.coalesce(F.col("num_trades"), F.lit(1).cast("bigint")).alias("num_trades"),
        yyyymm(F.col("time")).alias("yyyymm"))


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge freshly built candles into stored ones; the fresh row wins a key.

    Both sides are one union and one keyed aggregate: the fresh candles are
    simply the newest version of their keys (version above any insert time).
    """
    old = stored.select(*KEY, *VALUES, F.unix_micros("inserted_at").alias("_version"))
    new = fresh.select(*KEY, *VALUES, F.lit(FRESH_VERSION).alias("_version"))
    latest = latest_versions(old.unionByName(new), version="_version")
    return latest.select(
        "time", "symbol", "time_frame", "open", "high", "low", "close", "volume",
        F.coalesce(F.col("num_trades"), F.lit(1).cast("bigint")).alias("num_trades"),
        yyyymm(F.col("time")).alias("yyyymm"))
