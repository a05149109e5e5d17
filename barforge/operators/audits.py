"""Data-quality audits and summaries over the trade log and fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.keys import message_key

QUANTILE_ACCURACY = 10000


def key_collisions(valid: DataFrame) -> DataFrame:
    """Message keys that several symbol spellings map to.

    Two-level aggregation (key, spelling) then key, each combined map-side.
    """
    spellings = valid.groupBy(message_key(F.col("product_id")).alias("key"),
                              "product_id").agg(F.count(F.lit(1)).alias("n"))
    per_key = spellings.groupBy("key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("trades"))
    return per_key.where(F.col("spellings") > 1)


def redelivered(trades: DataFrame) -> DataFrame:
    """Delivery ids seen more than once, with the number of copies."""
    per_seq = trades.groupBy("seq", "product_id", "received_at").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_seq.where(F.col("copies") > 1)


def arrival_lag_quantiles(valid: DataFrame,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol: trade count, approximate p50/p90/p99 and exact max lag.

    ``lag_ms`` is arrival (whole ms) minus event time. Quantiles come from
    mergeable sketches, so a hot symbol is summarised map-side; with the
    default accuracy a reported quantile is within 1/10000 of the true rank.
    """
    lag = (F.unix_millis(F.col("received_at")) - F.col("timestamp_ms")).alias("lag_ms")
    per_symbol = valid.select(F.col("product_id").alias("symbol"), lag).groupBy(
        "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("lag_ms").alias("max_ms"))
    return per_symbol.select(
        "symbol", "trades", F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"), "max_ms")


def order_fill_summary(executions: DataFrame) -> DataFrame:
    """Per order: symbol and side of its earliest fill, fill count, quantity,
    volume-weighted price, fees and time span. Each ``exec_id`` counts once."""
    fills = executions.distinct()
    per_order = fills.groupBy("order_id").agg(
        F.min_by(F.struct("symbol", "side"), F.struct("time", "exec_id")).alias("_first"),
        F.count(F.lit(1)).alias("fills"),
        F.sum("fill_qty").alias("quantity"),
        F.sum(F.col("fill_px") * F.col("fill_qty")).alias("_notional"),
        F.sum("fee_usd").alias("fees"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    q = F.col("quantity")
    return per_order.select(
        "order_id", F.col("_first.symbol").alias("symbol"),
        F.lower(F.col("_first.side")).alias("side"), "fills", "quantity",
        F.when(q != 0, F.col("_notional") / q).alias("avg_px"), "fees",
        "first_time", "last_time")
