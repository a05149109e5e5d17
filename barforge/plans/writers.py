"""Month-partitioned Parquet tables that are safe to replay into.

Layout: ``<table>/yyyymm=YYYYMM/part-*.parquet``. Rows are range-partitioned
by (yyyymm, key) before writing, so each task writes a contiguous key range
of one month and every file is sorted by key: readers skip row groups by
Parquet min/max statistics, and a busy month is written by many tasks.

Write rules:

* **replace** (candles, positions): the rows given are the whole new content
  of their months; only those months are rewritten (dynamic partition
  overwrite), the rest of the table is untouched.
* **append** (signals, executions): every insert is kept, repeats included.
* **idempotent append** (indicators, streamed candles): each batch lands in
  its own ``batch_id`` sub-partition, and rewriting a batch replaces exactly
  what it wrote before. Readers deduplicate keys (latest batch wins), so a
  replayed batch never shows a key twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.time import yyyymm
from barforge.operators.store import latest_versions

MONTH = "yyyymm"
BATCH = "batch_id"
# Conditions of a path that holds no table yet: no folder, or one without data files.
NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def no_table_yet(error: AnalysisException) -> bool:
    """Whether a failed read only means that nothing has been written."""
    return error.getCondition() in NO_TABLE


def with_month(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``yyyymm`` from a time or date column (UTC)."""
    if MONTH in df.columns:
        return df
    return df.withColumn(MONTH, yyyymm(F.col(time_col)))


def sorted_layout(df: DataFrame, sort_cols: list[str], parts: list[str]) -> DataFrame:
    return df.repartitionByRange(*[F.col(c) for c in parts + sort_cols]) \
             .sortWithinPartitions(*parts, *sort_cols)


def write_replace(df: DataFrame, path: str, sort_cols: list[str],
                  time_col: str = "time") -> None:
    """Rewrite the months present in ``df``; other months stay as they are."""
    data = with_month(df, time_col)
    (sorted_layout(data, sort_cols, [MONTH]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))


def write_append(df: DataFrame, path: str, sort_cols: list[str],
                 time_col: str = "time") -> None:
    """Append every row; the table keeps repeats."""
    data = with_month(df, time_col)
    sorted_layout(data, sort_cols, [MONTH]).write.mode("append").partitionBy(MONTH).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, sort_cols: list[str],
                time_col: str = "time") -> None:
    """Idempotent append of one batch: a rewrite of ``batch_id`` replaces it."""
    data = with_month(df, time_col).withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    # A batch is already bounded, so its rows are only sorted where they are;
    # no shuffle (and no range sampling pass) per batch.
    (data.sortWithinPartitions(MONTH, *sort_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, BATCH).parquet(path))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_batches_latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Read an idempotent-append table with one row per key (latest batch)."""
    return latest_versions(spark.read.parquet(path), key=key, version=BATCH).drop(BATCH)


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        df = read_table(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if not no_table_yet(error):
            raise
        return None
