"""Create the market-data tables in a catalog, idempotently.

Five tables, all Parquet and partitioned by month: ``candles`` (a replacing
table, read with keyed replace), ``indicators``, ``signals`` and
``executions`` (append tables) and ``positions_daily`` (one row per date).
Running the bootstrap again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TABLES = {
    "candles": ("time TIMESTAMP, symbol STRING, time_frame INT, open DOUBLE, high DOUBLE, "
                "low DOUBLE, close DOUBLE, volume DOUBLE, num_trades BIGINT"),
    "indicators": ("time TIMESTAMP, symbol STRING, time_frame INT, atr_14 DOUBLE, "
                   "rsi_14 DOUBLE, ema_14 DOUBLE, sma_14 DOUBLE, macd DOUBLE"),
    "signals": ("signal_id STRING, time TIMESTAMP, symbol STRING, type STRING, "
                "intended_notional DOUBLE, intended_price DOUBLE, "
                "drop_from_anchor_pct DOUBLE, atr_at_signal DOUBLE, config_version STRING"),
    "executions": ("exec_id STRING, order_id STRING, time TIMESTAMP, symbol STRING, "
                   "side STRING, fill_px DOUBLE, fill_qty DOUBLE, fee_usd DOUBLE"),
    "positions_daily": ("date DATE, btc_qty DOUBLE, avg_cost DOUBLE, cash_usd DOUBLE, "
                        "last_dca_anchor_px DOUBLE"),
}


def bootstrap(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create ``database`` and its tables under ``location`` if missing.

    Returns the qualified table names.
    """
    if not database.isidentifier():
        raise ValueError(f"not a plain identifier: {database!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for name, columns in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}, yyyymm INT) "
                  f"USING parquet PARTITIONED BY (yyyymm) LOCATION '{location}/{name}'")
        names.append(f"{database}.{name}")
    return names
