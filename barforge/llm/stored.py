"""Cut a plan's lineage by writing its rows once.

``checkpoint()`` computes its rows twice, once to count and once to write. A
written table is computed once, is compressed, and outlives its executors too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import scratch_path

# Rows of at most a few fixed-width columns that may be copied to every executor.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, purpose: str) -> DataFrame:
    """A stored table of narrow rows to join with, marked for broadcast if its count allows it."""
    table = stored(df, purpose)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
