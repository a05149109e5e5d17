"""What late trades left wrong in the stored candles and indicators.

The consumer ignores a trade whose window has closed, so that window's candle
lacks it. Here every trade is folded, and a window is known to hold a late
trade when its last arrival comes after the arrival that closed it. A wrong
candle also spoils the indicators of the 26 candles that follow it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.time import millis_to_timestamp
from barforge.operators import indicators
from barforge.operators.candles import fold_candles
from barforge.operators.replay import tag_trades


def complete_candles(trades: DataFrame, widths: int | tuple[int, ...]) -> DataFrame:
    """Closed candles with their late trades, and ``late`` where there are any.

    ``trades`` must be valid and deduplicated; newest windows are still open.
    """
    closed = tag_trades(trades, widths).where(F.col("_closed_by").isNotNull())
    folded = fold_candles(
        closed, [F.col("_symbol").alias("symbol"), F.col("_tf").alias("time_frame"),
                 F.col("_window_ms").alias("window_ms"), F.col("_closed_by").alias("closed_by")],
        F.col("_arrival"), keep_order=True)
    return folded.select(
        millis_to_timestamp(F.col("window_ms")).alias("time"), "symbol", "time_frame",
        "open", "high", "low", "close", "volume", "num_trades",
        (F.col("last_order") > F.col("closed_by")).alias("late"))


def _traced(trades: DataFrame, widths: int | tuple[int, ...], side: str) -> DataFrame:
    """The consumer's closed candles with a trace of the trades they hold; values carry the side's name."""
    kept = tag_trades(trades, widths).where(~F.col("_late") & F.col("_closed_by").isNotNull())
    keys = [F.col("_symbol").alias("symbol"), F.col("_tf").alias("time_frame"), F.col("_window_ms").alias("window_ms")]
    traces = kept.groupBy(*keys).agg(F.bit_xor(F.xxhash64("_arrival")).alias("trace"))
    folded = fold_candles(kept, keys, F.col("_arrival")).join(traces, ["symbol", "time_frame", "window_ms"])
    return folded.select(millis_to_timestamp(F.col("window_ms")).alias("time"), "symbol", "time_frame",
                         F.struct("open", "high", "low", "close", "volume", "num_trades", "trace").alias(side))


def changed_candles(trades: DataFrame, late: Column, widths: int | tuple[int, ...]) -> DataFrame:
    """Closed candles that change when trades marked ``late`` take their places in arrival order.

    ``trades`` are the symbols' trades in full, each once, ordered by ``seq``. ``action`` is
    'upsert' or 'delete'; a deleted candle has no values. A late trade may also make others
    late that were kept before.
    """
    before, after = _traced(trades.where(~late), widths, "before"), _traced(trades, widths, "after")
    both = before.join(after, ["time", "symbol", "time_frame"], "full")
    same = F.col("before").isNotNull() & F.col("after").isNotNull() & (
        F.struct("before.num_trades", "before.trace") == F.struct("after.num_trades", "after.trace"))
    return both.where(~same).select(
        "time", "symbol", "time_frame", F.when(F.col("after").isNull(), "delete").otherwise("upsert").alias("action"),
        *[f"after.{c}" for c in ("open", "high", "low", "close", "volume", "num_trades")])


def corrected_indicators(candles: DataFrame) -> DataFrame:
    """New indicator rows of all candles that a late trade affects.

    The five values are null where the gate withholds the row, which tells the
    table to drop what it holds there.
    """
    series = indicators.prepare_series(candles, version=None, carry=("late",))
    values = indicators.classic_values(indicators.with_series_inputs(series)).withColumn(
        "_affected", F.max("late").over(indicators._last(indicators.GATE_N)))
    rows = values.where(~F.col("_halo") & F.col("_affected")
                        & (F.col("n") >= indicators.GATE_N))
    names = {"atr": "atr_14", "rsi": "rsi_14", "ema": "ema_14", "sma": "sma_14", "macd": "macd"}
    holds = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != 0, F.lit(False)) for c in names])
    return rows.select("time", "symbol", "time_frame",
                       *[F.when(holds, F.col(c)).alias(out) for c, out in names.items()])
