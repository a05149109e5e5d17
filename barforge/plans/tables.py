"""Jobs that maintain the stored tables: compaction, upserts and appends.

Each job takes its input DataFrame and a table path. Merging into an
existing table first materialises the merged months with ``checkpoint()``
(in the session's shared checkpoint folder), which cuts the read of the
old files out of the lineage before those months are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import store
from barforge.operators.validation import split_complete_records, validate_trades
from barforge.plans import writers
from barforge.session import checkpoint_root

CANDLE_KEY = ["symbol", "time_frame", "time"]
CANDLE_OUT = ["time", "symbol", "time_frame", "open", "high", "low", "close",
              "volume", "num_trades", "yyyymm"]


def compact_candles(candles: DataFrame, path: str) -> None:
    """Write the candle table with one row per key, month by month."""
    writers.write_replace(store.compacted(candles), path, CANDLE_KEY)


def read_candle_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CANDLE_OUT)


def upsert_candles(spark: SparkSession, fresh: DataFrame, path: str,
                   stored: DataFrame | None = None) -> DataFrame:
    """Merge fresh candles into the table at ``path``; the fresh row wins a key.

    Only the months that receive fresh candles are rewritten. ``stored`` is
    the current content (read from ``path`` when omitted). Returns the merged
    rows of the touched months.
    """
    if stored is None:
        current = writers.try_read(spark, path)
        stored = (current.withColumn("inserted_at", F.timestamp_micros(F.lit(0)))
                  if current is not None else None)
    # Built once for both uses; its few months then prune the stored table's folders.
    checkpoint_root(spark)
    fresh = fresh.checkpoint()
    months = [r.yyyymm for r in writers.with_month(fresh).select("yyyymm").distinct().collect()]
    if stored is None:
        merged = store.upsert(fresh.limit(0).withColumn(
            "inserted_at", F.timestamp_micros(F.lit(0))), fresh)
    else:
        touched = writers.with_month(stored).where(F.col("yyyymm").isin(months))
        merged = store.upsert(touched.drop("yyyymm"), fresh)
    merged = merged.checkpoint()
    writers.write_replace(merged, path, CANDLE_KEY)
    return merged


def append_batch(df: DataFrame, path: str, batch_id: int, key: list[str]) -> None:
    """Idempotent append of one batch (see :mod:`barforge.plans.writers`)."""
    writers.write_batch(df, path, batch_id, key)


def read_latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """An idempotent-append table, each key once."""
    return writers.read_batches_latest(spark, path, key)


def append_records(records: DataFrame, path: str, quarantine_path: str,
                   sort_cols: list[str]) -> None:
    """Validate and append records; rows with a null column are quarantined."""
    ok, bad = split_complete_records(records)
    writers.write_append(ok, path, sort_cols)
    writers.write_append(bad, quarantine_path, sort_cols)


def upsert_positions(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Keep each date's latest recorded snapshot, merged with the table.

    Loading the same records again, or in another order, gives the same
    table: a date's row is replaced by its latest version, never added.
    """
    current = writers.try_read(spark, path)
    incoming = records
    if current is not None:
        incoming = records.unionByName(current.drop("yyyymm"))
    latest = store.latest_versions(incoming, key=["date"], version="recorded_at")
    checkpoint_root(spark)
    latest = latest.checkpoint()
    writers.write_replace(latest, path, ["date"], time_col="date")


def validate_trade_log(trades: DataFrame, path: str) -> None:
    """Split the trade log into complete trades and quarantined ones.

    Each ``seq`` once; one job writes ``valid=true`` and ``valid=false``
    partitions side by side, so rejects never mix with the valid log. Every
    task writes its own rows into both folders (no shuffle by the flag, which
    would put nearly the whole log in one task).
    """
    (validate_trades(trades).sortWithinPartitions("valid", "seq")
     .write.mode("overwrite").partitionBy("valid").parquet(path))


def compact_batches(spark: SparkSession, path: str, out: str, key: list[str]) -> None:
    """Rewrite an idempotent-append table as one row per key, month by month.

    Streams append one ``batch_id`` folder per micro-batch; compacting into
    ``out`` gives readers a table without batch folders to list, with the
    latest batch winning each key.
    """
    latest = writers.read_batches_latest(spark, path, key)
    writers.write_replace(latest.drop("yyyymm"), out, key)
