"""Per-symbol window closing on a stream, with the open windows in a small table.

Spark's event-time watermark is shared by all keys, so a quiet symbol's window would
close on another symbol's clock, and the result would depend on how input is split into
micro-batches. The consumer's rule is per symbol: a window closes when a later trade *of
the same symbol* falls in a later window, and a trade whose window starts before the open
one is late.

:class:`WindowFold` applies that rule to one micro-batch after another. A batch is folded
with built-in aggregates (:mod:`barforge.operators.folding`), so a busy symbol is spread
over all tasks, and merged with the open candles that the batch before left. What it
leaves is one row a series: the open candle, the number of closed ones and the last 26 of
them, which is all that indicators look back on.

A batch reads the state its predecessor wrote and writes its own beside it. One that
failed is run again from the same state and writes the same rows, so nothing is lost or
counted twice, also across restarts. Trades at or before the last arrival of their symbol
are repeats, or landed late; they are kept apart (see ``behind``) and join no candle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions.keys import arrival_key
from barforge.functions.time import millis_to_timestamp, window_start_millis
from barforge.operators import indicators
from barforge.operators.folding import PRICES, before_all, fold_trades, widen
from barforge.plans import writers
from barforge.streaming.history import LOOKBACK, StoredHistory

ARRIVAL = ["a0", "a1", "a2"]
SERIES = ["symbol", "time_frame"]
CANDLE_KEY = [*SERIES, "time"]
STATE = ("symbol string, time_frame int, window_ms bigint, open double, high double, low double, close double, "
         "volume double, num_trades bigint, closed bigint, newest_ms bigint, last_arrival decimal(38,0), "
         "recent array<struct<n:bigint,window_ms:bigint,open:double,high:double,low:double,close:double>>")


def stream_trades(trades: DataFrame, arrival: list, symbol: str = "product_id") -> DataFrame:
    """The columns that :class:`WindowFold` reads; ``arrival`` is one to three whole-number columns."""
    keys = [F.lit(0)] * (3 - len(arrival)) + arrival
    return trades.select(F.col(symbol).alias("symbol"), "timestamp_ms", "price", "quantity",
                         *[k.cast("bigint").alias(name) for k, name in zip(keys, ARRIVAL)])


class WindowFold:
    """Stores the candles that a micro-batch of trades closes, then their indicator rows.

    Under ``out_dir`` it keeps ``candles``, ``indicators`` (if wanted), ``behind`` and
    ``state``. With a ``history``, the candle table also holds candles from before the
    stream, and new candles continue those series.
    """

    def __init__(self, out_dir: str, widths: int | tuple[int, ...], with_indicators: bool = True,
                 history: StoredHistory | None = None):
        self.out_dir = out_dir
        self.widths = (widths,) if isinstance(widths, int) else tuple(widths)
        self.with_indicators = with_indicators
        self.history = history

    def _state_path(self, batch_id: int) -> str:
        return f"{self.out_dir}/state/{batch_id % 2}"

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What batch ``batch_id`` left; nothing before the first."""
        if batch_id < 0:
            return spark.createDataFrame([], STATE)
        return spark.read.schema(STATE).parquet(self._state_path(batch_id))

    def __call__(self, trades: DataFrame, batch_id: int) -> None:
        spark = trades.sparkSession
        state = self._state(spark, batch_id - 1)
        known = state.groupBy("symbol").agg(F.max("newest_ms").alias("newest_ms"),
                                            F.max("last_arrival").alias("last_arrival"))
        # Copies are exact. Grouping turns -0.0 into 0.0, so the doubles stay beside the key.
        once = trades.groupBy("symbol", "timestamp_ms", *ARRIVAL).agg(
            F.any_value("price").alias("price"), F.any_value("quantity").alias("quantity"))
        rows = once.withColumn("arrival", arrival_key([F.col(c) for c in ARRIVAL])).join(
            known.select("symbol", "last_arrival"), "symbol", "left").persist()
        repeated = F.coalesce(F.col("arrival") <= F.col("last_arrival"), F.lit(False))
        partial = fold_trades(rows.where(~repeated).drop("last_arrival"), self.widths, known).persist()
        held = state.select(*SERIES, "window_ms", *PRICES, before_all().alias("first"), before_all().alias("last"))
        candles = self._numbered(widen(partial, self.widths, held), state).persist()
        try:
            closed = candles.where("window_ms < newest").select(
                millis_to_timestamp(F.col("window_ms")).alias("time"), *SERIES, *PRICES, "n")
            writers.write_batch(closed, f"{self.out_dir}/candles", batch_id, CANDLE_KEY)
            near = self._near(candles, state)
            if self.with_indicators:
                self._indicators(self.history.continued(near, closed) if self.history else near, closed, batch_id)
            self._write_behind(rows.where(repeated), batch_id)
            self._write_state(candles, near, partial, known, batch_id)
        finally:
            for kept in (candles, partial, rows):
                kept.unpersist()

    def _numbered(self, candles: DataFrame, state: DataFrame) -> DataFrame:
        """Candles with ``n``, their place in the series, and the series' ``newest`` window."""
        series = Window.partitionBy(*SERIES)
        return candles.join(state.select(*SERIES, "closed"), SERIES, "left").select(
            "*", F.max("window_ms").over(series).alias("newest"),
            (F.coalesce("closed", F.lit(0)) + F.row_number().over(series.orderBy("window_ms"))).alias("n"))

    def _near(self, candles: DataFrame, state: DataFrame) -> DataFrame:
        """The closed candles of the batch and the last ones before it."""
        fields = ["n", "window_ms", "open", "high", "low", "close"]
        before = state.select(*SERIES, F.explode("recent").alias("r")).select(*SERIES, *[f"r.{c}" for c in fields])
        return before.unionByName(candles.where("window_ms < newest").select(*SERIES, *fields)).withColumn(
            "time", millis_to_timestamp(F.col("window_ms")))

    def _indicators(self, near: DataFrame, closed: DataFrame, batch_id: int) -> None:
        rows = indicators.gate(indicators.classic_values(indicators.with_series_inputs(near)))
        fresh = rows.join(closed.select(*CANDLE_KEY), CANDLE_KEY, "left_semi").select(
            "time", *SERIES, F.col("atr").alias("atr_14"), F.col("rsi").alias("rsi_14"),
            F.col("ema").alias("ema_14"), F.col("sma").alias("sma_14"), "macd")
        writers.write_batch(fresh, f"{self.out_dir}/indicators", batch_id, CANDLE_KEY)

    def _write_behind(self, behind: DataFrame, batch_id: int) -> None:
        spread = behind.withColumn("time_frame", F.explode(F.array(*[F.lit(int(w)) for w in self.widths])))
        writers.write_batch(spread.select(
            millis_to_timestamp(window_start_millis(F.col("timestamp_ms"), F.col("time_frame"))).alias("time"),
            *SERIES, "price", "quantity", *ARRIVAL), f"{self.out_dir}/behind", batch_id, CANDLE_KEY)

    def _write_state(self, candles: DataFrame, near: DataFrame, partial: DataFrame, known: DataFrame,
                     batch_id: int) -> None:
        reached = partial.groupBy("symbol").agg(F.max("base_ms").alias("newest_ms"), F.max("last").alias("last_arrival"))
        reached = reached.unionByName(known).groupBy("symbol").agg(
            F.max("newest_ms").alias("newest_ms"), F.max("last_arrival").alias("last_arrival"))
        back = Window.partitionBy(*SERIES).orderBy(F.desc("n"))
        recent = near.withColumn("_back", F.row_number().over(back)).where(F.col("_back") <= LOOKBACK).groupBy(
            *SERIES).agg(F.sort_array(F.collect_list(F.struct(
                "n", "window_ms", "open", "high", "low", "close"))).alias("recent"))
        left = candles.where("window_ms = newest").withColumn("closed", F.col("n") - 1)
        (left.join(reached, "symbol").join(recent, SERIES, "left")
         .select(*[c.split()[0] for c in STATE.split(", ")]).write.mode("overwrite").parquet(self._state_path(batch_id)))
