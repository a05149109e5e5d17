"""Periodic runs of words: text that repeats itself at once, such as stuck generators and bad crawls leave.

A run is a stretch of words with smallest period q, at least ``min_periods`` periods
and ``min_words`` words long, that no neighbouring word continues. For every period a
grid of places so wide apart that each run holds one of them gives the candidates
(their number is harmonic: n/1 + n/2 + ...). A place counts if its word and the next two
come again one period later; a recompression grammar of the texts that have such places
then tells how far the period reaches on both sides, whatever the length.

Words are what ASCII white space separates. Null and empty texts have no words and no
runs; repeated rows are searched each; an empty table gives no rows; further columns are
ignored. A whole text is one unit of work: memory grows with the longest text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.recompression import Grammar

SLICE_BYTES = 4 << 20
GRID = 1 << 20
ALIKE = 3  # words in a row that must come again, where a run has as many
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def grid(words: int, min_words: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of a text of ``words`` words.

    Every run of a period holds one of its places with ``ALIKE`` words that come again.
    """
    periods = np.arange(1, words // min_periods + 1)
    again = np.maximum(min_words, min_periods * periods) - periods
    steps = again - np.minimum(ALIKE, again) + 1
    counts = np.maximum(0, -(-(words - periods) // steps))
    parts = np.cumsum(counts) // GRID
    for part in np.unique(parts):
        now = parts == part
        count = counts[now]
        before = np.repeat(np.cumsum(count) - count, count)
        yield (np.arange(len(before)) - before) * np.repeat(steps[now], count), np.repeat(periods[now], count)


@lru_cache(maxsize=4096)
def _short_grid(words: int, min_words: int, min_periods: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return list(grid(words, min_words, min_periods))


def find_runs(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_words: int,
              min_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``symbols`` holds texts of ``sizes`` words from ``starts``, with unique symbols around each.
    """
    places, periods = [], []

    def keep(at: np.ndarray, period: np.ndarray) -> None:
        again = np.maximum(min_words, min_periods * period) - period
        for ahead in range(ALIKE):
            same = again <= ahead
            same[~same] = symbols[at[~same] + ahead] == symbols[(at + period)[~same] + ahead]
            at, period, again = at[same], period[same], again[same]
        places.append(at)
        periods.append(period)

    short: list[tuple[np.ndarray, np.ndarray]] = []
    for start, size in zip(starts.tolist(), sizes.tolist()):
        if size < max(min_words, min_periods):
            continue
        parts = (_short_grid if size < 2000 else grid)(size, min_words, min_periods)
        if size < 2000:
            short.extend((at + start, period) for at, period in parts)
        else:
            for at, period in parts:
                keep(at + start, period)
    if short:
        keep(*map(np.concatenate, zip(*short)))
    at, period = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (places, periods))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # The grammar needs only the texts with candidates, each with the unique symbol before it.
    held = np.zeros(len(starts), bool)
    held[np.searchsorted(starts, at, side="right") - 1] = True
    origin = np.flatnonzero(np.r_[np.repeat(held, sizes + 1), True])
    grammar = Grammar(symbols[origin])
    left = np.searchsorted(origin, at)
    start = at - grammar.extend(left, left + period, forward=False)
    length = at + period + grammar.extend(left, left + period) - start
    long = length >= np.maximum(min_words, min_periods * period)
    found = np.unique(np.stack([start, length, period], 1)[long], axis=0)
    # The same stretch also has the multiples of its period; the smallest comes first.
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(1)]] if len(found) else found


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return zip(cuts[:-1], cuts[1:])


def analyse(texts: pa.Array, min_words: int, min_periods: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text its number of words, its runs, and its words without repeated periods."""
    lists = pc.ascii_split_whitespace(texts)
    ends, words = lists.offsets.to_numpy(), lists.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(real)][ends - ends[0]]
    words = words.filter(pa.array(real))
    sizes, text_of = np.diff(ends), np.repeat(np.arange(len(texts)), np.diff(ends))
    codes = words.dictionary_encode()
    known = len(codes.dictionary)
    # A unique symbol before, between and after the texts.
    place = np.arange(len(words)) + text_of + 1
    symbols = np.full(len(words) + len(texts) + 1, -1)
    symbols[place] = codes.indices.to_numpy()
    symbols[symbols < 0] = known + np.arange(len(texts) + 1)
    starts = ends[:-1] + np.arange(len(texts)) + 1
    runs = find_runs(symbols, starts, sizes, min_words, min_periods)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    # Words after a run's first period are dropped.
    dropped = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped)[place] == 0
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)][ends], pa.int32()),
                                    words.filter(pa.array(kept)))
    found = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
    per_text = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))]
    return (pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), found),
            pc.binary_join(left, " "))


def periodic_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document its words' count, its runs by start and period, and its text with each run cut to one period."""
    if min_periods < 2:
        raise ValueError("a run needs at least two periods")
    names = ["doc_id", "n_words", "runs", "collapsed"]

    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for start, end in _slices(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     *analyse(texts.slice(start, end - start), min_words, min_periods)], names)

    return (docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def digest(found: DataFrame) -> DataFrame:
    """The longest run of each document and checksums of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"),
                        "collapsed").select(
        "doc_id", "n_runs", (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.finer")).alias("period"),
        F.expr("1000 * best.length div -best.finer").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
