"""Fill the catalog's market-data tables and report what they hold.

The tables are those of :mod:`barforge.plans.catalog`. Rows go in by table name, so the
catalog knows every month, and each month is sorted by the table's key. A load replaces
the months it brings, so loading the same rows again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import indicators, store
from barforge.operators.validation import split_complete_records
from barforge.plans import writers
from barforge.plans.catalog import TABLES, bootstrap

SORTED_BY = {
    "candles": ["symbol", "time_frame", "time"],
    "indicators": ["symbol", "time_frame", "time"],
    "signals": ["symbol", "time", "signal_id"],
    "executions": ["symbol", "time", "order_id", "exec_id"],
    "positions_daily": ["date"],
}


def time_column(table: str) -> str:
    return "date" if table == "positions_daily" else "time"


def load_table(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Replace the months of ``database.table`` that ``rows`` bring."""
    data = writers.with_month(rows, time_column(table)).select(*spark.table(f"{database}.{table}").columns)
    (writers.sorted_layout(data, SORTED_BY[table], [writers.MONTH]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(f"{database}.{table}"))


def load(spark: SparkSession, database: str, location: str, candles: DataFrame, signals: DataFrame,
         executions: DataFrame, positions: DataFrame) -> None:
    """Create missing tables under ``location`` and load stored candles and records into all five.

    Indicators are computed from the loaded candles. Signals and executions with a null
    column are set aside under ``location/quarantine``; the others keep their repeats.
    """
    bootstrap(spark, database, location)
    load_table(spark, database, "candles", store.compacted(candles))
    load_table(spark, database, "indicators", indicators.indicator_table(
        spark.table(f"{database}.candles"), version=None))
    for table, records in (("signals", signals), ("executions", executions)):
        complete, broken = split_complete_records(records)
        load_table(spark, database, table, complete)
        writers.write_replace(broken.where(F.col("time").isNotNull()), f"{location}/quarantine/{table}",
                              SORTED_BY[table])
    load_table(spark, database, "positions_daily", store.latest_versions(positions, ["date"], "recorded_at"))


def months(spark: SparkSession, database: str) -> DataFrame:
    """Per table and month its rows' number and first and last time."""
    def held(table: str) -> DataFrame:
        time = F.col(time_column(table)).cast("timestamp")
        return spark.table(f"{database}.{table}").groupBy(writers.MONTH).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"),
            F.max(time).alias("last_time")).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(held, TABLES))
