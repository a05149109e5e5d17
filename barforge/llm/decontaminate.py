"""Benchmark decontamination: n-gram seeds by rarity, then Smith-Waterman alignment.

Every word n-gram of a test item that the corpus holds is a seed, so a copy is
found as long as one run of n words survived its edits. The seed that is rarest in
the corpus is tried first, with the words an exact copy would have around it; if
they are no full copy, every stretch that an alignment through any seed can reach
is aligned. Edited and paraphrased copies keep a high alignment score. A long
excerpt counts whatever its share of the item: ``min_run`` verbatim words, or an
edited stretch that scores as much, are enough.

Each task holds at most about ``max_words`` words of the benchmark; a larger one is
searched in parts, each in a pass of its own over the texts.
Null and empty texts or items match nothing, nor do items of fewer than n words;
repeated items each match; one row per (document id, item id) keeps the best
score; further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.passes import keep_texts

WORD = re.compile(r"\w+")
MAX_WORDS = 5_000_000


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def grams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return list(zip(*(tokens[k:] for k in range(n))))


def align(pairs: list[tuple[list[str], list[str]]], match: int = 2, mismatch: int = -1,
          gap: int = -1) -> np.ndarray:
    """Smith-Waterman score of every (item, passage) pair, as a share of a full copy's."""
    if not pairs:
        return np.zeros(0)
    codes: dict[str, int] = {}
    rows, cols = max(len(a) for a, _ in pairs), max(len(b) for _, b in pairs)
    left, right = np.full((len(pairs), rows), -1), np.full((len(pairs), cols), -2)
    for i, (a, b) in enumerate(pairs):
        left[i, :len(a)] = [codes.setdefault(w, len(codes)) for w in a]
        right[i, :len(b)] = [codes.setdefault(w, len(codes)) for w in b]
    steps = gap * np.arange(cols + 1)
    table, best = np.zeros((len(pairs), cols + 1), np.int64), np.zeros(len(pairs), np.int64)
    for r in range(rows):
        new = np.maximum(table + gap, 0)
        new[:, 1:] = np.maximum(new[:, 1:], table[:, :-1] + np.where(
            left[:, r, None] == right, match, mismatch))
        table = np.maximum.accumulate(new - steps, axis=1) + steps
        best = np.maximum(best, table.max(1))
    return best / (match * np.array([max(1, len(a)) for a, _ in pairs]))


def align_all(pairs: list[tuple[list[str], tuple[str, ...]]], cells: int = 1 << 18) -> list[float]:
    """Scores of all pairs, aligned in groups of similar length and bounded size."""
    order = sorted(range(len(pairs)), key=lambda i: len(pairs[i][1]))
    scores, at = [0.0] * len(pairs), 0
    while at < len(order):
        end = at + 1
        while end < len(order) and (end + 1 - at) * max(1, len(pairs[order[end]][1])) <= cells:
            end += 1
        part = order[at:end]
        for i, score in zip(part, align([pairs[i] for i in part]).tolist()):
            scores[i] = score
        at = end
    return scores


def find_seeds(items: dict[int, list[str]], counts: dict[tuple[str, ...], int], n: int
               ) -> dict[tuple[str, ...], tuple[int, dict[int, tuple[int, int]]]]:
    """Seed n-gram to its count in the corpus and its first and last position in each item."""
    seeds: dict[tuple[str, ...], tuple[int, dict[int, tuple[int, int]]]] = {}
    for item, tokens in items.items():
        for p, gram in enumerate(grams(tokens, n)):
            if counts.get(gram):
                places = seeds.setdefault(gram, (counts[gram], {}))[1]
                places[item] = places.get(item, (p, p))[0], p
    return seeds


def reach(hits: list[tuple[int, int, int]], size: int, n: int) -> list[tuple[int, int]]:
    """Stretches of a text that hold every best alignment through one of the seeds.

    A hit is a text position with the seed's first and last position in the item of ``size``
    words. On either side of a seed an alignment gains 2 a word and loses 1 a skipped one, so
    it spans at most three times the item's words there.
    """
    out: list[tuple[int, int]] = []
    for start, end in sorted((max(0, at - 3 * last), at + n + 3 * (size - n - first))
                             for at, first, last in hits):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


@dataclass
class Matcher:
    """A part of the benchmark with its seeds, ready to search texts."""

    source: dict[int, int | None]
    items: dict[int, list[str]]
    seeds: dict[tuple[str, ...], tuple[int, dict[int, tuple[int, int]]]]
    needed: dict[int, float]
    n: int

    def searcher(self) -> Callable[[str | None], dict[int, float]]:
        """A function from a text to the items it holds with their scores; keeps known alignments."""
        items, seeds, needed, n = self.items, self.seeds, self.needed, self.n
        known_scores: dict[tuple, float] = {}

        def score(keys: list[tuple]) -> list[float]:
            """Scores of (item, passage) pairs; passages come again in copied documents."""
            if len(known_scores) > 50_000:
                known_scores.clear()
            new = [key for key in dict.fromkeys(keys) if key not in known_scores]
            known_scores.update(zip(new, align_all([(items[i], p) for i, p in new])))
            return [known_scores[key] for key in keys]

        def search(text: str | None) -> dict[int, float]:
            w = words(text)
            own = list(zip(*(w[k:] for k in range(n))))
            if seeds.keys().isdisjoint(own):
                return {}
            hits: dict[int, list] = {}
            rarest: dict[int, tuple] = {}
            for at, gram in enumerate(own):
                if gram in seeds:
                    count, places = seeds[gram]
                    for item, (first, last) in places.items():
                        hits.setdefault(item, []).append((at, first, last))
                        rarest[item] = min(rarest.get(item, (count, at, first)), (count, at, first))
            best, wide = {}, []
            for item, (_, at, p) in rarest.items():
                tokens = items[item]
                if w[max(0, at - p):at - p + len(tokens)] == tokens:
                    best[item] = 1.0
                    continue
                for start, end in reach(hits[item], len(tokens), n):
                    passage = tuple(w[start:end])
                    held = set(passage)
                    # No alignment scores more than the item's words that the passage holds.
                    if sum(t in held for t in tokens) / len(tokens) >= needed[item]:
                        wide.append((item, passage))
            for (item, _), value in zip(wide, score(wide)):
                best[item] = max(best.get(item, 0.0), value)
            return {item: value for item, value in best.items() if value >= needed[item]}

        return search


def _matcher(texts: DataFrame, tests: DataFrame, n: int, min_score: float, min_run: int) -> Matcher:
    """Count the n-grams of ``tests`` (i, t) over all ``texts`` (i, t) and pick the seeds."""
    source, items = {}, {}
    for key, row in enumerate(sorted(tests.collect(), key=lambda r: (r.i is None, r.i, r.t or ""))):
        tokens = words(row.t)
        if tokens:
            source[key], items[key] = row.i, tokens
    known = {g: i for i, g in enumerate(sorted({g for t in items.values() for g in grams(t, n)}))}

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(1).to_pylist():
                w = words(text)
                seen.update(known.keys() & set(zip(*(w[k:] for k in range(n)))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([known[g] for g in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())],
            ["gram", "docs"])

    # At most one row per n-gram of the benchmark comes back.
    frequency = {r.gram: r.docs for r in texts.mapInArrow(count, "gram long, docs long")
                 .groupBy("gram").agg(F.sum("docs").alias("docs")).collect()}
    needed = {key: min(min_score, min_run / len(tokens)) for key, tokens in items.items()}
    return Matcher(source, items, find_seeds(items, {g: frequency.get(i, 0) for g, i in known.items()}, n),
                   needed, n)


def _matchers(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str,
              item_text_col: str, n: int, min_score: float, min_run: int, max_words: int) -> Iterator[Matcher]:
    """One matcher for every ``max_words`` words of the benchmark, dealt by hash."""
    tests = benchmark.select(F.col(item_col).cast("long").alias("i"), F.col(item_text_col).alias("t"))
    texts = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    size = tests.agg(F.sum(F.size(F.split("t", r"\s+")))).first()[0] or 0
    parts = -(-size // max_words) or 1
    for part in range(parts):
        yield _matcher(texts, tests.where(F.pmod(F.xxhash64("i", "t"), F.lit(parts)) == part),
                       n, min_score, min_run)


def contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 4, min_score: float = 0.5,
                 min_run: int = 25, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text",
                 max_words: int = MAX_WORDS) -> DataFrame:
    """(doc_id, item_id, score) of every document passage that copies a test item."""
    texts = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))

    def matches(matcher: Matcher) -> DataFrame:
        def run(batches):
            search = matcher.searcher()
            for batch in batches:
                found: dict[tuple, float] = {}
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    for item, value in search(text).items():
                        pair = doc, matcher.source[item]
                        found[pair] = max(found.get(pair, 0.0), value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64()),
                     pa.array(list(found.values()), pa.float64())], ["doc_id", "item_id", "score"])

        return texts.mapInArrow(run, "doc_id long, item_id long, score double")

    found = reduce(DataFrame.unionByName, map(matches, _matchers(
        docs, benchmark, id_col, text_col, item_col, item_text_col, n, min_score, min_run, max_words)))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 4, min_score: float = 0.5,
                  min_run: int = 25, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  max_words: int = MAX_WORDS) -> DataFrame:
    """The documents that copy no test item, all their columns as they are."""
    clean = docs
    for matcher in _matchers(docs, benchmark, id_col, text_col, item_col, item_text_col, n, min_score,
                             min_run, max_words):
        def make_judge(matcher=matcher):
            search = matcher.searcher()
            return lambda text: not search(text)

        clean = keep_texts(clean, text_col, make_judge)
    return clean
