"""Technical indicators over stored candle series.

A series is one (symbol, time_frame); its candles, ordered by time, are
numbered ``n = 1, 2, ...`` with no gap filling, and every lookback counts
rows, never time. Each value uses only its own candle and earlier ones, so
an indicator is computed *as of every candle* in one window pass: one shuffle
by series, one sort, and the window functions below.

Two modes:

``classic`` (the default) keeps the historical definitions exactly:

* ATR and RSI average ``p + 1`` values (candles ``n-p .. n``), simple means,
  first defined at ``n = p + 2``; RSI is 100 when the mean loss is 0.
* SMA is the mean of the last ``p`` closes, first defined at ``n = p + 1``.
* EMA is a decayed sum over the last ``p`` closes started from 0,
  ``sum_j a(1-a)^j c[n-j]`` with ``a = 2/(p+1)``, so it runs low (a constant
  100 gives 86.512567 at ``p = 14``); first defined at ``n = p + 1``.
* MACD is read at the oldest of its ``slow`` rows, which reduces to
  ``(a_fast - a_slow) * c[n-slow+1]``; first defined at ``n = slow + 1``.
* A value of exactly 0 means "not available" for ATR, SMA, EMA and MACD;
  RSI keeps 0. The indicator table keeps a candle only when ``n >= 27`` and
  all five values are non-zero.

``standard`` uses textbook windows: ATR, RSI and SMA over the last ``p``
rows, EMA and MACD seeded with the oldest close of their window, and keeps
every candle with ``n >= 27``.

Decayed sums are folds over a sliding ``collect_list`` in the JVM (Spark's
``aggregate`` higher-order function); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "time_frame"]
KEY = ["time", "symbol", "time_frame"]
GATE_N = 27


CHUNK_ROWS = 1 << 20
HALO = 26


def _series_window():
    return Window.partitionBy(*SERIES, "_chunk").orderBy("time")


def _last(rows: int):
    """Frame of the current row and the ``rows - 1`` before it."""
    return _series_window().rowsBetween(-(rows - 1), 0)


def prepare_series(candles: DataFrame, version: str | None = "inserted_at",
                   halo: int = HALO, chunk_rows: int | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Candles split into bounded chunks of their series, with positions ``n``.

    A series grows with its time span, and one hot symbol must not pin a
    task, so each series is cut into time chunks of at most ``chunk_rows``
    candles (``floor(epoch seconds / (time_frame * chunk_rows))``: candles of
    a series are at least one width apart). Window functions then run per
    (symbol, time_frame, ``_chunk``). Each chunk also receives, as ``_halo``
    rows, the ``halo`` candles that precede it in its series, so lookbacks
    of up to ``halo`` rows see the same candles as over the whole series.

    ``n``, the absolute position in the series, is the chunk's base (the
    candles of earlier chunks, a prefix sum over a small per-chunk table)
    plus the position within the chunk. Keyed replace (latest ``version`` per
    key) happens inside the chunk, since all versions of a key share it.
    The tails that feed the halos are the newest ``halo`` times of each
    chunk, cut per map partition before their (small) shuffle.
    """
    from barforge.operators.joins import measured, side

    chunk_rows = CHUNK_ROWS if chunk_rows is None else int(chunk_rows)
    values = ["open", "high", "low", "close", *carry]
    vcols = [version] if version else []
    raw = candles.select("time", *SERIES, *values, *vcols).withColumn(
        "_chunk", F.floor(F.unix_seconds("time")
                          / (F.col("time_frame").cast("bigint") * F.lit(chunk_rows))))
    part = [*SERIES, "_chunk"]
    spans = raw.groupBy(*SERIES).agg((F.max("_chunk") > F.min("_chunk")).alias("_many"))
    if spans.where("_many").limit(1).count() == 0:
        # Every series fits in one chunk: no halos, and every base is 0.
        main = raw.select("time", *SERIES, *values, *vcols, "_chunk",
                          F.lit(None).cast("bigint").alias("n"),
                          F.lit(0).cast("bigint").alias("_base"),
                          F.lit(False).alias("_halo"))
        return _number_chunks(main, version, halo)

    counts = raw.select(*part, "time").distinct().groupBy(*part).agg(
        F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*SERIES).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks, small = measured(counts.withColumn(
        "_base", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).cast("bigint")))

    newest = Window.partitionBy(*part).orderBy(F.col("time").desc())
    tail = raw.withColumn("_rank", F.dense_rank().over(newest)).where(F.col("_rank") <= halo)
    if version:
        tail = tail.groupBy(*part, "time", "_rank").agg(
            *[F.max_by(c, version).alias(c) for c in values])
    tail = tail.join(side(chunks, small), part).withColumn(
        "n", F.col("_base") + F.col("_rows") - F.col("_rank") + 1)
    targets = chunks.select(*SERIES, F.col("_chunk").alias("_target"),
                            F.col("_base").alias("_target_base"))
    halos = (tail.withColumn("_target_base",
                             F.explode(F.sequence(F.col("n"), F.col("n") + halo - 1)))
             .join(side(targets, small), [*SERIES, "_target_base"])
             .select("time", *SERIES, *values,
                     F.col("_target").alias("_chunk"), "n",
                     F.lit(None).cast("bigint").alias("_base"),
                     F.lit(True).alias("_halo")))

    main = raw.join(side(chunks.select(*part, "_base"), small), part).select(
        "time", *SERIES, *values, *vcols, "_chunk",
        F.lit(None).cast("bigint").alias("n"), "_base", F.lit(False).alias("_halo"))
    if version:
        halos = halos.withColumn(version, F.lit(None).cast(dict(raw.dtypes)[version]))
    return _number_chunks(main.unionByName(halos), version, halo)


def _number_chunks(both: DataFrame, version: str | None, halo: int) -> DataFrame:
    """Keyed replace inside each chunk, then absolute positions ``n``."""
    part = [*SERIES, "_chunk"]
    if version:
        by_version = Window.partitionBy(*part).orderBy("time", version)
        both = (both.withColumn("_next_time", F.lead("time").over(by_version))
                .where(F.col("_next_time").isNull()
                       | (F.col("_next_time") != F.col("time")))
                .drop("_next_time", version))
    local = F.row_number().over(_series_window())
    n = F.when(F.col("_halo"), F.col("n")).otherwise(
        F.col("_base") + local - F.least(F.lit(halo).cast("bigint"), F.col("_base")))
    return both.withColumn("n", n).drop("_base")


def with_series_inputs(series: DataFrame) -> DataFrame:
    """Add ``n``, ``prev_close``, ``true_range``, ``change``, ``gain``, ``loss``.

    ``series`` comes from :func:`prepare_series`, or is any set of candles
    of whole series (then ``n`` is numbered here); a series that already
    carries ``n`` (for example the tail of a long series) keeps it.

    ``prev_close`` is the close of the previous stored candle across any time
    gap; the first candle of a series has none, so its change is null and its
    true range is ``high - low``.
    """
    if "_chunk" not in series.columns:
        series = series.withColumn("_chunk", F.lit(0).cast("bigint")).withColumn(
            "_halo", F.lit(False))
    w = _series_window()
    if "n" not in series.columns:
        series = series.withColumn("n", F.row_number().over(w))
    df = series.withColumn("prev_close", F.lag("close").over(w))
    prev = F.col("prev_close")
    change = F.col("close") - prev
    return df.select(
        "*",
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                   F.abs(F.col("low") - prev)).alias("true_range"),
        change.alias("change"),
        F.when(change > 0, change).otherwise(F.lit(0.0)).alias("gain"),
        F.when(change < 0, -change).otherwise(F.lit(0.0)).alias("loss"))


def _inputs(candles: DataFrame, version: str | None, halo: int = HALO) -> DataFrame:
    return with_series_inputs(prepare_series(candles, version, halo))


def decayed_sum(closes: Column, alpha: float) -> Column:
    """``sum_j a(1-a)^j x[last-j]`` over an oldest-first array, started from 0."""
    a = float(alpha)
    return F.aggregate(closes, F.lit(0.0),
                       lambda acc, x: acc * F.lit(1.0 - a) + x * F.lit(a))


def seeded_average(closes: Column, alpha: float) -> Column:
    """Textbook EMA over an oldest-first array: seeded with its first element."""
    a = float(alpha)
    return F.aggregate(F.slice(closes, 2, F.size(closes)), F.element_at(closes, 1),
                       lambda e, x: x * F.lit(a) + e * F.lit(1.0 - a))


def _rsi(gain: Column, loss: Column) -> Column:
    return F.when(loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(gain, loss)))


def _nonzero(x: Column) -> Column:
    return F.when(x != 0, x)


def check_periods(**periods: int) -> None:
    for name, p in periods.items():
        if p is None or int(p) < 1:
            raise ValueError(f"{name} must be at least 1, got {p!r}")


def classic_values(inputs: DataFrame, atr: int = 14, rsi: int = 14,
                     sma: int = 14, ema: int = 14, fast: int = 12,
                     slow: int = 26) -> DataFrame:
    """Classic-mode values before zero becomes null.

    Adds ``atr``, ``rsi``, ``sma``, ``ema``, ``macd`` (read at the oldest row)
    and ``macd_last`` (read at the newest row), each null until warmed up.
    ``inputs`` comes from :func:`with_series_inputs`.
    """
    check_periods(atr=atr, rsi=rsi, sma=sma, ema=ema, fast=fast, slow=slow)
    n = F.col("n")
    a_fast, a_slow, a_ema = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (ema + 1)
    closes_ema = F.collect_list("close").over(_last(ema))
    closes_slow = F.collect_list("close").over(_last(slow))
    return inputs.select(
        "*",
        F.when(n >= atr + 2, F.avg("true_range").over(_last(atr + 1))).alias("atr"),
        F.when(n >= rsi + 2, _rsi(F.avg("gain").over(_last(rsi + 1)),
                                  F.avg("loss").over(_last(rsi + 1)))).alias("rsi"),
        F.when(n >= sma + 1, F.avg("close").over(_last(sma))).alias("sma"),
        F.when(n >= ema + 1, decayed_sum(closes_ema, a_ema)).alias("ema"),
        F.when(n >= slow + 1, F.lit(a_fast - a_slow)
               * F.lag("close", slow - 1).over(_series_window())).alias("macd"),
        F.when(n >= slow + 1, decayed_sum(closes_slow, a_fast)
               - decayed_sum(closes_slow, a_slow)).alias("macd_last"),
    )


def standard_values(inputs: DataFrame, period: int = 14, fast: int = 12,
                    slow: int = 26) -> DataFrame:
    """Textbook values: ``p``-row windows and seeded exponential averages."""
    check_periods(period=period, fast=fast, slow=slow)
    n = F.col("n")
    closes_p = F.collect_list("close").over(_last(period))
    closes_slow = F.collect_list("close").over(_last(slow))
    return inputs.select(
        "*",
        F.when(n >= period + 1, F.avg("true_range").over(_last(period))).alias("atr"),
        F.when(n >= period + 1, _rsi(F.avg("gain").over(_last(period)),
                                     F.avg("loss").over(_last(period)))).alias("rsi"),
        F.when(n >= period, F.avg("close").over(_last(period))).alias("sma"),
        F.when(n >= period, seeded_average(closes_p, 2.0 / (period + 1))).alias("ema"),
        F.when(n >= slow, seeded_average(closes_slow, 2.0 / (fast + 1))
               - seeded_average(closes_slow, 2.0 / (slow + 1))).alias("macd"),
    )


def indicator_frame(candles: DataFrame, version: str | None = "inserted_at",
                    **periods: int) -> DataFrame:
    """Stored candles -> keyed replace -> every classic value, every candle."""
    p = {"atr": 14, "rsi": 14, "sma": 14, "ema": 14, "fast": 12, "slow": 26, **periods}
    halo = max(HALO, p["atr"] + 1, p["rsi"] + 1, p["sma"], p["ema"], p["slow"])
    df = classic_values(_inputs(candles, version, halo), **periods)
    return df.where(~F.col("_halo"))


def true_range(candles: DataFrame, version: str | None = "inserted_at") -> DataFrame:
    """True range of every candle but the first of its series."""
    df = _inputs(candles, version).where(~F.col("_halo"))
    return df.where(F.col("n") >= 2).select(*KEY, "prev_close", "true_range")


def price_changes(candles: DataFrame, version: str | None = "inserted_at") -> DataFrame:
    """Close-to-close change split into gain and loss (the inputs of RSI)."""
    df = _inputs(candles, version).where(~F.col("_halo"))
    return df.where(F.col("n") >= 2).select(*KEY, "change", "gain", "loss")


def single_indicator(candles: DataFrame, name: str,
                     version: str | None = "inserted_at") -> DataFrame:
    """One classic indicator at period 14 (MACD 12/26) for every candle.

    ``name`` is one of ``atr_14``, ``rsi_14``, ``sma_14``, ``ema_14``,
    ``macd_first_row`` or ``macd_last_row``.
    """
    df = indicator_frame(candles, version)
    value = {
        "atr_14": _nonzero(F.col("atr")),
        "rsi_14": F.col("rsi"),
        "sma_14": _nonzero(F.col("sma")),
        "ema_14": _nonzero(F.col("ema")),
        "macd_first_row": _nonzero(F.col("macd")),
        "macd_last_row": _nonzero(F.col("macd_last")),
    }[name]
    out = "macd" if name.startswith("macd") else name
    return df.select(*KEY, value.alias(out))


REPORTED = ["atr_14", "rsi_14", "ema_14", "sma_14", "macd"]


def _reported_cols() -> list[Column]:
    return [_nonzero(F.col("atr")).alias("atr_14"), F.col("rsi").alias("rsi_14"),
            _nonzero(F.col("ema")).alias("ema_14"),
            _nonzero(F.col("sma")).alias("sma_14"),
            _nonzero(F.col("macd")).alias("macd")]


def _reported(df: DataFrame) -> list[Column]:
    return _reported_cols()


def gate(df: DataFrame) -> DataFrame:
    """Keep warmed-up candles whose five values are all present and non-zero."""
    ok = (F.col("n") >= GATE_N)
    for c in ("atr", "rsi", "ema", "sma", "macd"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    return df.where(ok)


def indicator_table(candles: DataFrame, version: str | None = "inserted_at",
                    mode: str = "classic") -> DataFrame:
    """The indicator table, one row per qualifying candle.

    ``mode="classic"`` (default) keeps candles with ``n >= 27`` whose five
    classic values are all non-zero; ``mode="standard"`` keeps every candle
    with ``n >= 27`` with textbook values.
    """
    if mode == "standard":
        return indicator_table_standard(candles, version)
    if mode != "classic":
        raise ValueError(f"mode must be 'classic' or 'standard', got {mode!r}")
    df = gate(indicator_frame(candles, version))
    return df.select("time", "symbol", "time_frame", *_reported(df))


def suppressed_rows(candles: DataFrame, version: str | None = "inserted_at") -> DataFrame:
    """Warmed-up candles the gate withholds because a value is exactly 0."""
    df = indicator_frame(candles, version)
    zero = F.lit(False)
    for c in ("atr", "rsi", "ema", "sma", "macd"):
        zero = zero | (F.col(c) == 0)
    return df.where((F.col("n") >= GATE_N) & zero).select(
        "time", "symbol", "time_frame", F.col("atr").alias("atr_14"),
        F.col("rsi").alias("rsi_14"), F.col("ema").alias("ema_14"),
        F.col("sma").alias("sma_14"), "macd")


def indicator_table_standard(candles: DataFrame,
                             version: str | None = "inserted_at") -> DataFrame:
    """Textbook indicator table: every candle with ``n >= 27``, zeros kept."""
    df = standard_values(_inputs(candles, version)).where(~F.col("_halo"))
    return df.where(F.col("n") >= GATE_N).select(
        "time", "symbol", "time_frame", F.col("atr").alias("atr_14"),
        F.col("rsi").alias("rsi_14"), F.col("ema").alias("ema_14"),
        F.col("sma").alias("sma_14"), "macd")


def custom_periods(candles: DataFrame, p_atr: int = 7, p_rsi: int = 7,
                   p_sma: int = 50, p_ema: int = 20, fast: int = 5, slow: int = 35,
                   version: str | None = "inserted_at") -> DataFrame:
    """The five classic indicators with chosen periods, every candle."""
    df = indicator_frame(candles, version, atr=p_atr, rsi=p_rsi, sma=p_sma,
                         ema=p_ema, fast=fast, slow=slow)
    return df.select(*KEY, _nonzero(F.col("atr")).alias("atr"), F.col("rsi").alias("rsi"),
                     _nonzero(F.col("sma")).alias("sma"),
                     _nonzero(F.col("ema")).alias("ema"),
                     _nonzero(F.col("macd")).alias("macd"))


def snapshot(candles: DataFrame, version: str | None = "inserted_at") -> DataFrame:
    """Each series' indicators as of its newest candle, ungated.

    Only the newest ``HALO + 1`` candles of a series matter, so they are
    taken with a per-series top-N (cut per map partition before the
    shuffle) and numbered from the series' candle count; the indicator
    windows then run over those few rows instead of the whole history.
    """
    keep = HALO + 1
    newest_first = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    top = candles.withColumn("_rank", F.dense_rank().over(newest_first)).where(
        F.col("_rank") <= keep)
    values = ["open", "high", "low", "close"]
    if version:
        top = top.groupBy(*SERIES, "time", "_rank").agg(
            *[F.max_by(c, version).alias(c) for c in values])
    counts = candles.select(*SERIES, "time").distinct().groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_count"))
    tail = top.join(counts, SERIES).select(
        "time", *SERIES, *values, "_rank",
        (F.col("_count") - F.col("_rank") + 1).alias("n"))
    newest = classic_values(with_series_inputs(tail)).where(F.col("_rank") == 1)
    return newest.select("symbol", "time_frame", "time", F.col("n").cast("int").alias("n"),
                         *_reported_cols())


def warmup_status(candles: DataFrame, version: str | None = "inserted_at") -> DataFrame:
    """Per series: candle count and which indicators have enough history."""
    key = candles.select(*KEY).distinct() if version else candles.select(*KEY)
    counts = key.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("candles"))
    c = F.col("candles")
    return counts.select("symbol", "time_frame", "candles",
                         (c >= 16).alias("atr_ready"), (c >= 16).alias("rsi_ready"),
                         (c >= 15).alias("sma_ready"), (c >= 15).alias("ema_ready"),
                         (c >= GATE_N).alias("macd_ready"))
