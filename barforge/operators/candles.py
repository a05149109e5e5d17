"""OHLCV candles from trades.

A candle folds the trades of one symbol and one epoch-aligned tumbling
window. ``open`` and ``close`` are the prices of the first and last trade in
an *order* given by the caller: arrival (``seq``) by default, event time for
:func:`ohlcv_event_order`. Because the order is an explicit column, every
field is a mergeable aggregate (``min_by``/``max_by``/``max``/``min``/``sum``/
``count``): Spark computes partial candles map-side and shuffles only those.

Several widths are built in one job by rolling candles of the finest common
width up to the coarser ones (windows are epoch-aligned, so every fine window
lies inside exactly one coarse window). Raw trades are shuffled once, however
many widths are asked for.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.keys import arrival_key, message_key
from barforge.functions.time import millis_to_timestamp, window_start_millis
from barforge.sources.schemas import CANDLE_COLUMNS

DEFAULT_WIDTHS = (60, 3600, 14400, 86400)


def _order(order: str | Column) -> Column:
    return F.col(order) if isinstance(order, str) else order


def fold_candles(trades: DataFrame, group: list[Column], order: Column,
                 keep_order: bool = False) -> DataFrame:
    """Aggregate trades into candle fields per ``group``.

    With ``keep_order`` the first and last order keys are kept so the
    candles can be rolled up further.
    """
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"),
    ]
    if keep_order:
        aggs += [F.min(order).alias("first_order"),
                 F.max(order).alias("last_order")]
    return trades.groupBy(*group).agg(*aggs)


def _finish(df: DataFrame, width: int | Column) -> DataFrame:
    tf = F.lit(width).cast("int") if isinstance(width, int) else width.cast("int")
    return df.select(millis_to_timestamp(F.col("window_ms")).alias("time"),
                     "symbol", tf.alias("time_frame"), "open", "high", "low",
                     "close", "volume", "num_trades")


def ohlcv(trades: DataFrame, width_seconds: int = 3600,
          order: str | Column = "seq", symbol: str = "product_id") -> DataFrame:
    """Candles of one width per symbol; no trade is dropped as late.

    ``trades`` must already be valid and deduplicated.
    """
    _check_width(width_seconds)
    o = _order(order)
    folded = fold_candles(
        trades,
        [F.col(symbol).alias("symbol"),
         window_start_millis(F.col("timestamp_ms"), width_seconds).alias("window_ms")],
        o)
    return _finish(folded, width_seconds)


def ohlcv_event_order(trades: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Candles whose open and close follow event time, then arrival."""
    return ohlcv(trades, width_seconds,
                 order=arrival_key([F.col("timestamp_ms"), F.col("seq")]))


def multi_frame(trades: DataFrame, widths: tuple[int, ...] = DEFAULT_WIDTHS,
                order: str | Column = "seq", symbol: str = "product_id") -> DataFrame:
    """Candles at several widths, told apart by ``time_frame``.

    Trades are folded once at the greatest common width; the result is
    exploded over the widths and folded again, so the second shuffle carries
    fine candles, not trades.
    """
    widths = tuple(sorted(set(int(w) for w in widths)))
    for w in widths:
        _check_width(w)
    base = reduce(gcd, widths)
    o = _order(order)
    fine = fold_candles(
        trades,
        [F.col(symbol).alias("symbol"),
         window_start_millis(F.col("timestamp_ms"), base).alias("base_ms")],
        o, keep_order=True)
    if len(widths) == 1 and widths[0] == base:
        return _finish(fine.withColumnRenamed("base_ms", "window_ms"), base)
    exploded = fine.withColumn(
        "time_frame", F.explode(F.array(*[F.lit(w) for w in widths])))
    rolled = exploded.groupBy(
        "symbol", "time_frame",
        window_start_millis(F.col("base_ms"), F.col("time_frame")).alias("window_ms"),
    ).agg(
        F.min_by("open", "first_order").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_order").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
    )
    return _finish(rolled, F.col("time_frame"))


def ohlcv_by_key(trades: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Candles grouped by message key, so 'A/B' and 'A-B' share a candle.

    ``symbol`` is the spelling of the last trade to arrive in the window.
    """
    _check_width(width_seconds)
    keyed = trades.withColumn("key", message_key(F.col("product_id")))
    folded = keyed.groupBy(
        "key", window_start_millis(F.col("timestamp_ms"), width_seconds).alias("window_ms"),
    ).agg(
        F.max_by("product_id", "seq").alias("symbol"),
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"),
    )
    return folded.select(
        "key", millis_to_timestamp(F.col("window_ms")).alias("time"), "symbol",
        F.lit(width_seconds).cast("int").alias("time_frame"),
        *CANDLE_COLUMNS[3:])


def _check_width(width: int) -> None:
    if int(width) < 1:
        raise ValueError("candle width must be at least one second")
