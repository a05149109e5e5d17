"""Exact top-k by inner product over an impact-ordered index, a score at a time.

Vectors become integers floor(scale * x). Each block of candidates keeps its
postings by descending quantised impact: first the components of the highest
absolute level, then the next. After a segment the scores so far and the norm of
what is left bound every score; the search stops once those bounds leave few
possible members, which are rescored exactly, or when all postings are read.

Queries and candidates meet in a grid of bounded blocks, so memory depends on
neither table's size. Vectors that are null, empty, or hold null or non-finite
components take no part, nor do candidates of another length than the query's.
Ties go to the smaller id, and rows repeated under one id are candidates each. Scores
are exact whatever the components' size; one beyond 64 bits is shown as the largest
number that fits.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (0.2, 0.05, 0.0)  # as shares of a block's largest component
RESCORED = 0.05  # share of the pairs below which exact scores cost less than the next segment


def impact_segments(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings split at falling impact levels, each with the norm of all later ones."""
    size, out, left = np.abs(x), [], np.ones(x.shape, bool)
    top = size.max(initial=0)
    for level in LEVELS:
        now = left & (size >= level * top)
        left &= ~now
        out.append((np.where(now, x, 0), np.sqrt((np.where(left, x, 0) ** 2).sum(1))))
    return out


def exact_scores(q: np.ndarray, x: np.ndarray) -> list[int]:
    """Inner products of whole numbers held as doubles."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * len(q) < 2 ** 53:
        return (x @ q).astype(np.int64).tolist()
    whole = [int(a) for a in q]
    return [sum(a * int(b) for a, b in zip(whole, row)) for row in x]


def search(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int
           ) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's k best rows of this block, itself excluded."""
    segments, out, whole = impact_segments(x), [], np.sqrt((x ** 2).sum(1))
    for at in range(0, len(q), 256):
        part, part_ids = q[at:at + 256], q_ids[at:at + 256]
        norm = np.sqrt((part ** 2).sum(1))[:, None]
        scores = np.zeros((len(part), len(x)))
        own = part_ids[:, None] == ids[None, :]
        for postings, rest in segments:
            scores += part @ postings.T
            slack = norm * (rest + 1e-12 * whole)[None, :] + 1e-6
            low = np.where(own, -np.inf, scores - slack)
            bar = np.partition(low, -k, axis=1)[:, -k] if len(x) > k else np.full(len(part), -np.inf)
            possible = ~own & (scores + slack >= bar[:, None])
            if possible.mean() <= RESCORED:
                break
        for r in range(len(part)):
            at_r = np.flatnonzero(possible[r])
            best = heapq.nsmallest(k, zip((-s for s in exact_scores(part[r], x[at_r])), ids[at_r].tolist()))
            out.extend((int(part_ids[r]), i, max(-2 ** 63, min(2 ** 63 - 1, -s))) for s, i in best)
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding",
          block_queries: int = 8192, block_rows: int = 16384) -> DataFrame:
    """(query_id, rank, id, score) of the k highest scores for every query row."""
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("i"),
                         F.col(vector_col).cast("array<double>").alias("v")).where(
            "i is not null and size(v) > 0 and "
            "forall(v, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))")

    rows, asked = usable(vectors), usable(queries)
    across = max(1, -(-rows.count() // block_rows))
    down = max(1, -(-asked.count() // block_queries))
    place = F.pmod(F.monotonically_increasing_id(), F.lit(across))
    row = F.pmod(F.monotonically_increasing_id(), F.lit(down))
    left = asked.withColumn("r", row).withColumn(
        "c", F.explode(F.sequence(F.lit(0), F.lit(across - 1)).cast("array<long>")))
    right = rows.withColumn("c", place).withColumn(
        "r", F.explode(F.sequence(F.lit(0), F.lit(down - 1)).cast("array<long>")))

    def matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        table = table.combine_chunks()
        ids, lists = table["i"].to_numpy(), table["v"].combine_chunks()
        sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        ends = np.cumsum(sizes)
        whole = np.floor(flat * scale)
        out = {}
        for n in np.unique(sizes):
            pick = np.flatnonzero(sizes == n)
            out[int(n)] = (ids[pick], whole[(ends[pick] - n)[:, None] + np.arange(n)])
        return out

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and b.num_rows:
            q, x = matrices(a), matrices(b)
            found = [f for n in q.keys() & x.keys() for f in search(*q[n], *x[n], k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in
                         zip(("query_id", "id", "score"), columns)})

    found = (left.groupBy("r", "c").cogroup(right.groupBy("r", "c"))
             .applyInArrow(meet, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
