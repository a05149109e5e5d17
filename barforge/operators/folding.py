"""Fold trades once for candles of any number of widths, each closed by its own rule.

A trade is late at a width if an earlier one of its symbol falls in a later window of
that width. Trades are therefore folded once, into windows of the greatest common width
and by the set of widths at which they are late; these partial candles are then widened.
However many widths there are, each trade is read, joined and shuffled once, and no task
holds all trades of a symbol.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import window_start_millis

PRICES = ["open", "high", "low", "close", "volume", "num_trades"]


def before_all() -> Column:
    """An arrival before every trade's."""
    return F.lit(-1).cast("decimal(38,0)")


def _merged(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """Partial candles of the same keys as one, opened by the first and closed by the last to arrive."""
    return rows.groupBy(*keys).agg(
        F.min_by("open", "first").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"), F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"), F.min("first").alias("first"), F.max("last").alias("last"))


def fold_trades(trades: DataFrame, widths: tuple[int, ...], reached: DataFrame | None = None) -> DataFrame:
    """Partial candles (symbol, base_ms, late, prices, first, last) of the trades.

    ``trades`` has symbol, timestamp_ms, price, quantity and ``arrival`` (decimal, from 0),
    each trade once. Bit i of ``late`` tells that the trades are late at ``widths[i]``.
    ``reached`` (symbol, newest_ms) says how far earlier trades of a symbol came.
    """
    if any(int(w) < 1 for w in widths):
        raise ValueError("candle width must be at least one second")
    placed = trades.withColumn("base_ms", window_start_millis(F.col("timestamp_ms"), reduce(gcd, widths)))
    places = placed.select("symbol", "base_ms", "arrival")
    if reached is not None:
        places = places.unionByName(reached.select("symbol", F.col("newest_ms").alias("base_ms"),
                                                   before_all().alias("arrival")))
    marks = places.groupBy("symbol", "base_ms").agg(F.min("arrival").alias("first"))
    late = F.lit(0)
    for i, width in enumerate(widths):
        # A window closes with the first arrival in any later one of its width.
        later = (Window.partitionBy("symbol").orderBy(-window_start_millis(F.col("base_ms"), width))
                 .rangeBetween(Window.unboundedPreceding, -1))
        marks = marks.withColumn(f"closed_{i}", F.min("first").over(later))
        late = late + F.when(F.col("arrival") > F.col(f"closed_{i}"), F.lit(1 << i)).otherwise(F.lit(0))
    tagged = placed.join(marks.drop("first"), ["symbol", "base_ms"])
    return tagged.groupBy("symbol", "base_ms", late.alias("late")).agg(
        F.min_by("price", "arrival").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "arrival").alias("close"), F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"), F.min("arrival").alias("first"), F.max("arrival").alias("last"))


def widen(partial: DataFrame, widths: tuple[int, ...], held: DataFrame | None = None) -> DataFrame:
    """Candles (symbol, time_frame, window_ms, prices, first, last) of every width, late trades left out.

    ``held`` are open candles of earlier trades, with the same columns.
    """
    on_time = F.filter(F.array(*(F.when(F.col("late").bitwiseAND(1 << i) == 0, F.lit(int(w)))
                                 for i, w in enumerate(widths))), lambda w: w.isNotNull())
    spread = partial.select("*", F.explode(on_time).alias("time_frame")).withColumn(
        "window_ms", window_start_millis(F.col("base_ms"), F.col("time_frame")))
    keys = ["symbol", "time_frame", "window_ms"]
    rows = spread.select(*keys, *PRICES, "first", "last")
    return _merged(rows if held is None else rows.unionByName(held), [F.col(k) for k in keys])
