"""SimHash near-duplicates by the generalised pigeonhole principle.

Fingerprint bits that vary together are grouped into partitions. If two
fingerprints differ in at most d bits and the partitions' thresholds sum to
d - partitions + 1, they are within the threshold of some partition, so probing
each partition finds every pair. Dynamic programming picks the thresholds (-1
skips a partition) with the fewest estimated candidates on a bounded sample;
the sample moves only the cost, never the result.

Buckets of up to ``bucket_rows`` fingerprints are verified pairwise. Fuller ones
would grow with the square of their size: their members are linked through the
values one bit away instead, which two fingerprints share exactly when they
differ in at most two bits.

Null and empty texts have fingerprint zero. Copies share a fingerprint and are
linked without pairs; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barforge.llm.components import components
from barforge.llm.stored import lookup, stored, unused

SAMPLE = 4000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the XXH64 values of a text's word shingles."""
    import xxhash
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    else:
        grams = [b" ".join(words)]
    value = xxhash.xxh64_intdigest
    hashes = np.array([value(g, 42) for g in grams], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fp) and the columns to keep; fp is the fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *keep, F.col(text_col).alias("fp"))

    def run(batches):
        for batch in batches:
            *kept, texts = batch.columns
            fps = np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(fps.view(np.int64))], batch.schema.names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fp", LongType())]))


def bit_groups(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Group the 64 bits (0 is the lowest) so that correlated ones share a partition."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    centred = bits - bits.mean(0) if len(bits) else np.zeros((1, 64))
    norm = np.sqrt((centred ** 2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(norm, norm)
    left, groups = list(range(64)), []
    for g in range(parts):
        size = -(-len(left) // (parts - g))
        group = [left.pop(0)]
        while len(group) < size:
            nearest = max(left, key=lambda b: (alike[b, group].mean(), -b))
            left.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def thresholds(sample: np.ndarray, rows: int, groups: list[list[int]], distance: int) -> list[int]:
    """Per partition threshold with the least estimated candidates and probes in sum."""
    sample = sample[:1500]
    n = max(1, len(sample))
    costs = []
    for group in groups:
        mask = np.uint64(sum(1 << b for b in group))
        apart = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)
        probes, row = 0.0, [0.0]
        for t in range(distance + 1):
            probes += len(list(combinations(group, t)))
            pairs = max(0, int((apart <= t).sum()) - n) / n ** 2 * rows + rows * probes / 2 ** len(group)
            row.append(pairs + 2 * probes)
        costs.append(row)  # costs[i][t + 1]
    best = {0: (0.0, [])}
    for row in costs:
        best = {total: min((best[total - k][0] + row[k], best[total - k][1] + [k - 1])
                           for k in range(distance + 2) if total - k in best)
                for total in range(distance + 2)}
    return best[distance + 1][1]


def _roots(fps: np.ndarray, distance: int) -> np.ndarray:
    """For each member of a bucket the smallest index linked to it, directly or not."""
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= distance
    root = np.arange(len(fps))
    while True:
        low = np.where(near, root[None, :], len(fps)).min(1)
        if (low == root).all():
            return root
        root = low


def links(distinct: DataFrame, distance: int, parts: int | None = None,
          bucket_rows: int = 256) -> DataFrame:
    """Links (a, b) that connect fingerprints (column fp, each once) within ``distance`` bits."""
    parts = parts or distance + 1
    sample = np.array([r.fp for r in distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()],
                      np.int64).view(np.uint64)
    groups = bit_groups(sample, parts)
    limits = thresholds(sample, distinct.count(), groups, distance)

    def probe(batches):
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for part, (group, limit) in enumerate(zip(groups, limits)):
                value = fps & np.uint64(sum(1 << b for b in group))
                for t in range(limit + 1):
                    for flipped in combinations(group, t):
                        key = value ^ np.uint64(sum(1 << b for b in flipped))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(fps), part)), pa.array(key.view(np.int64)),
                             pa.array(fps.view(np.int64))], ["part", "key", "fp"])

    def verify(batches):
        for batch in batches:
            for members in batch.column(0).to_pylist():
                fps = np.array(members, np.int64)
                root = _roots(fps.view(np.uint64), distance)
                far = root != np.arange(len(fps))
                yield pa.RecordBatch.from_arrays([pa.array(fps[far]), pa.array(fps[root[far]])],
                                                 ["a", "b"])

    probes = distinct.select("fp").mapInArrow(probe, "part long, key long, fp long")
    if distance > 2:  # no shared one-bit neighbour: all buckets are verified pairwise
        full = None
        small = probes
    else:
        sizes = probes.groupBy("part", "key").count()
        full = stored(sizes.where(F.col("count") > bucket_rows).select("part", "key"), "full_buckets")
        small = probes.join(full, ["part", "key"], "left_anti") if not full.isEmpty() else probes
    found = (small.groupBy("part", "key").agg(F.sort_array(F.collect_set("fp")).alias("fps"))
             .where("size(fps) > 1").select("fps").mapInArrow(verify, "a long, b long"))
    if full is None or full.isEmpty():
        return found
    crowded = probes.join(full, ["part", "key"], "left_semi").select("fp").distinct()
    around = crowded.select("fp", F.explode(F.expr(
        "concat(array(fp), transform(sequence(0, 63), b -> fp ^ shiftleft(1L, b)))")).alias("near"))
    # At most 65 fingerprints lie within one bit of a value.
    shared = around.groupBy("near").agg(F.sort_array(F.collect_set("fp")).alias("fps"))
    if distance < 2:  # two neighbours of a value are two bits apart, but each is one from the value itself
        return found if distance == 0 else found.unionByName(shared.where("array_contains(fps, near)").select(
            F.explode("fps").alias("a"), F.col("near").alias("b")).where("a <> b"))
    return found.unionByName(shared.where("size(fps) > 1").select(
        F.explode(F.slice("fps", 2, 65)).alias("a"), F.col("fps")[0].alias("b")))


def _classes(distinct: DataFrame, distance: int, bucket_rows: int) -> DataFrame:
    """Fingerprints (fp, first, rows) with the least ``first`` and all ``rows`` of their component."""
    members = components(links(distinct, distance, bucket_rows=bucket_rows))
    rooted = stored(distinct.join(members, distinct.fp == members.node, "left").select(
        "fp", "first", "rows", F.coalesce("root", "fp").alias("root")), "rooted")
    whole = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    return stored(rooted.select("fp", "root").join(whole, "root").drop("root"), "classes")


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, bucket_rows: int = 256,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its fingerprint and component: the smallest id reachable through links."""
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")),
                      "distinct")
    return prints.join(_classes(distinct, distance, bucket_rows), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, bucket_rows: int = 256,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, all its columns as they are.

    The smallest id stays; a missing id comes last. Rows of one id and text are one document.
    The texts are never shuffled unless there are too many copies to name to every executor.
    """
    row, own = unused(docs, "row_hash"), F.col(id_col).cast("long")
    keyed = docs.withColumn(row, F.xxhash64(own, text_col))
    prints = stored(fingerprints(keyed.withColumn(id_col, own), shingle, id_col, text_col, keep=(row,))
                    .withColumnRenamed(row, "row"), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
        F.count("*").alias("rows")), "distinct")
    several = lookup(_classes(distinct, distance, bucket_rows).where("rows > 1").select(
        "fp", F.col("first.row").alias("first_row"), F.col("first.doc_id").alias("first_id")), "copied")
    chosen = (F.col("row") == F.col("first_row")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    counted = stored(prints.join(several, "fp").groupBy("doc_id", "row").agg(
        F.bool_or(chosen).alias("stays"), F.count("*").alias("times")), "copies")

    def named(rows: DataFrame, purpose: str) -> tuple[DataFrame, Column]:
        some = lookup(rows.select(F.col("row").alias("_row"), F.col("doc_id").alias("_id")), purpose)
        return some, (F.col(row) == F.col("_row")) & own.eqNullSafe(F.col("_id"))

    kept = keyed.join(*named(counted.where("not stays"), "dropped"), "left_anti")
    repeated = counted.where("stays and times > 1")
    if not repeated.isEmpty():
        again = named(repeated, "repeated")
        kept = kept.join(*again, "left_anti").unionByName(
            kept.join(*again, "left_semi").dropDuplicates([row]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
