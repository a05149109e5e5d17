"""The consumer's window rules, replayed over a whole trade log in batch.

A streaming consumer keeps one open window per symbol. Reading trades in
arrival order, it drops a trade whose window starts before the symbol's open
window (late), folds a trade into the open window, and closes that window
when a trade of the same symbol lands in a later one. The symbol's newest
window is still open when the log ends.

Replaying that per-row loop as one sorted pass per symbol would put a hot
symbol in a single task. Instead the rules are restated over windows:

* ``first_arrival(s, b)``: earliest arrival among the trades of window ``b``;
* ``closed_by(s, b)``: the earliest arrival in any *later* window of ``s`` (a
  suffix minimum over the symbol's windows, null for the newest window).

A trade in window ``b`` is late exactly when it arrives after
``closed_by(s, b)``, and window ``b`` is emitted exactly when ``closed_by`` is
set. The per-window table grows with the time span, not with the number of
trades, so the only window function runs over that small table while the
trades themselves are joined and folded in parallel by (symbol, window). The
join broadcasts the window table when it is measured small and shuffles both
sides by (symbol, window) otherwise; the fold then reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.time import millis_to_timestamp, window_start_millis
from barforge.operators.candles import fold_candles
from barforge.operators.joins import join_checked, measured, side
from barforge.session import checkpoint_root

SALT_BUCKETS = 16
LATE_PER_TASK = 1_000_000
MARK_CHUNK = 1 << 16


def _prepare(trades: DataFrame, widths: int | tuple[int, ...], symbol: str,
             arrival: Column) -> DataFrame:
    """Add ``_symbol``, ``_tf`` (width), ``_window_ms`` and ``_arrival``.

    Several widths are independent consumers; each trade appears once per width.
    """
    widths = (widths,) if isinstance(widths, int) else tuple(widths)
    if any(int(w) < 1 for w in widths):
        raise ValueError("candle width must be at least one second")
    tf = (F.lit(int(widths[0])).cast("int") if len(widths) == 1
          else F.explode(F.array(*[F.lit(int(w)).cast("int") for w in widths])))
    with_tf = trades.select("*", tf.alias("_tf"))
    return with_tf.select(
        "*", F.col(symbol).alias("_symbol"),
        window_start_millis(F.col("timestamp_ms"), F.col("_tf")).alias("_window_ms"),
        arrival.alias("_arrival"))


def window_marks(prepared: DataFrame, chunk_windows: int | None = None) -> DataFrame:
    """Per symbol and window: its first arrival and the arrival that closes it.

    ``_closed_by`` is a suffix minimum over the symbol's windows, taken in
    two levels so no task holds a whole symbol: windows are grouped into
    chunks of at most ``chunk_windows`` consecutive windows; a running
    minimum runs inside each chunk, and a second one over the (small) table
    of chunk minimums carries in what later chunks contribute.
    """
    chunk_windows = MARK_CHUNK if chunk_windows is None else int(chunk_windows)
    first = prepared.groupBy("_symbol", "_tf", "_window_ms").agg(
        F.min("_arrival").alias("_first_arrival"))
    first = first.withColumn("_wchunk", F.floor(
        F.col("_window_ms") / (F.col("_tf").cast("bigint") * F.lit(1000 * chunk_windows))))
    if not first.isStreaming:
        # Both levels read this table; materialise it once instead of
        # scanning and aggregating the trade log twice.
        checkpoint_root(first.sparkSession)
        first = first.checkpoint()
    series = ["_symbol", "_tf"]
    within = (Window.partitionBy(*series, "_wchunk").orderBy(F.col("_window_ms").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    chunk_min = first.groupBy(*series, "_wchunk").agg(
        F.min("_first_arrival").alias("_chunk_first"))
    later_chunks = (Window.partitionBy(*series).orderBy(F.col("_wchunk").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = chunk_min.select(*series, "_wchunk", F.min("_chunk_first").over(
        later_chunks).alias("_carry"))
    marks = first.join(carried, [*series, "_wchunk"]).withColumn(
        "_closed_by", F.least(F.min("_first_arrival").over(within), F.col("_carry")))
    return marks.drop("_wchunk", "_carry")


def tag_trades(trades: DataFrame, widths: int | tuple[int, ...], symbol: str = "product_id",
               arrival: Column | None = None, with_copies: DataFrame | None = None) -> DataFrame:
    """Trades with ``_window_ms``, ``_arrival``, ``_closed_by`` and ``_late``.

    ``trades`` must be valid and deduplicated. ``with_copies`` are the same trades before
    deduplication, if at hand: copies cannot change the window marks, which are then built
    without deduplicating the log a second time.
    """
    arrival = F.col("seq") if arrival is None else arrival
    prepared = _prepare(trades, widths, symbol, arrival)
    marked = prepared if with_copies is None else _prepare(with_copies, widths, symbol, arrival)
    marks = window_marks(marked).select("_symbol", "_tf", "_window_ms", "_closed_by")
    tagged = join_checked(prepared, marks, ["_symbol", "_tf", "_window_ms"])
    return tagged.withColumn(
        "_late", F.coalesce(F.col("_arrival") > F.col("_closed_by"), F.lit(False)))


def _candles(tagged: DataFrame) -> DataFrame:
    folded = fold_candles(
        tagged, [F.col("_symbol").alias("symbol"), F.col("_tf").alias("time_frame"),
                 F.col("_window_ms").alias("window_ms")],
        F.col("_arrival"))
    return folded.select(
        millis_to_timestamp(F.col("window_ms")).alias("time"), "symbol",
        "time_frame", "open", "high", "low", "close", "volume", "num_trades")


def closed_candles(trades: DataFrame, widths: int | tuple[int, ...] = 3600,
                   symbol: str = "product_id", arrival: Column | None = None,
                   with_copies: DataFrame | None = None) -> DataFrame:
    """Candles the consumer emits: late trades dropped, newest windows withheld.

    With several widths each is replayed independently, told apart by
    ``time_frame``, in one plan. For ``with_copies`` see :func:`tag_trades`.
    """
    tagged = tag_trades(trades, widths, symbol, arrival, with_copies)
    kept = tagged.where(~F.col("_late") & F.col("_closed_by").isNotNull())
    return _candles(kept)


def open_windows(complete: DataFrame, width_seconds: int = 3600,
                 symbol: str = "product_id", arrival: Column | None = None
                 ) -> DataFrame:
    """Each symbol's still-open candle at the end of the log.

    The newest window of a symbol holds no late trade, so it is the plain
    candle of that window. Its start is a maximum, which duplicates cannot
    change, so ``complete`` (not yet deduplicated, copies exact) is filtered to
    the newest windows first and only that remainder is deduplicated and
    folded.
    """
    arrival = F.col("seq") if arrival is None else arrival
    prepared = _prepare(complete, width_seconds, symbol, arrival)
    newest = prepared.groupBy("_symbol", "_tf").agg(
        F.max("_window_ms").alias("_window_ms"))
    current = join_checked(prepared, newest, ["_symbol", "_tf", "_window_ms"], "left_semi")
    current = current.distinct()
    return _candles(current)


def late_trades(trades: DataFrame, width_seconds: int = 3600,
                symbol: str = "product_id", arrival: Column | None = None,
                salt_buckets: int = SALT_BUCKETS, with_copies: DataFrame | None = None) -> DataFrame:
    """Late trades with ``window_start`` and the ``open_window`` they missed.

    ``open_window`` is the newest window among the symbol's earlier arrivals:
    a running maximum over window marks in arrival order. The late trades of
    a series are spread over up to ``salt_buckets`` tasks, one per
    ``LATE_PER_TASK`` late trades, and the series' window marks are copied to
    each of its tasks; series without late trades copy nothing. A hot symbol
    therefore never pins one task. For ``with_copies`` see :func:`tag_trades`.
    """
    arrival = F.col("seq") if arrival is None else arrival
    prepared = _prepare(trades, width_seconds, symbol, arrival)
    marks = window_marks(prepared if with_copies is None else _prepare(with_copies, width_seconds, symbol, arrival))
    tagged = join_checked(prepared, marks.select("_symbol", "_tf", "_window_ms", "_closed_by"),
                          ["_symbol", "_tf", "_window_ms"])
    late = tagged.where(F.col("_arrival") > F.col("_closed_by"))
    series = ["_symbol", "_tf"]
    per_series = late.groupBy(*series).agg(F.count(F.lit(1)).alias("_late")).select(
        *series, F.least(F.lit(salt_buckets), F.greatest(F.lit(1), F.ceil(
            F.col("_late") / F.lit(LATE_PER_TASK)))).cast("int").alias("_salts"))
    per_series, small = measured(per_series)
    late = late.join(side(per_series, small), series).withColumn(
        "_salt", F.pmod(F.xxhash64("_arrival"), F.col("_salts")).cast("int"))
    copies = marks.join(side(per_series, small), series).select(
        *series, F.col("_first_arrival").alias("_arrival"),
        F.col("_window_ms").alias("_mark_ms"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    events = late.withColumn("_kind", F.lit(1)).unionByName(
        copies.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    running = (Window.partitionBy("_symbol", "_tf", "_salt").orderBy("_arrival", "_kind")
               .rowsBetween(Window.unboundedPreceding, 0))
    events = events.withColumn("_open_ms", F.max("_mark_ms").over(running))
    return events.where(F.col("_kind") == 1).select(
        "*", millis_to_timestamp(F.col("_window_ms")).alias("window_start"),
        millis_to_timestamp(F.col("_open_ms")).alias("open_window"))
