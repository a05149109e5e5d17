"""Connected components of a link table by repeated contraction.

Every round each node joins its neighbour of lowest random priority, links are
rewritten between the joined nodes, and those inside one node go; the number of
nodes falls by a constant share a round whatever the shape or size of a
component. Links and memberships stay in distributed tables written once a round.
Once the links left are few enough for one task, whatever the table's first size,
one union-find pass settles them and saves the last rounds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.stored import stored


def _unite(batches):
    """Every node of one task's links with the root of its component."""
    up: dict[int, int] = {}

    def root(node: int) -> int:
        while up.setdefault(node, node) != node:
            up[node] = node = up[up[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            up[root(a)] = root(b)
    nodes = list(up)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["a", "up"])


def components(links: DataFrame, task_links: int = 200_000) -> DataFrame:
    """From links (a long, b long): one row (node, root) for every linked node.

    ``task_links`` is the most links that a single task settles.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    members = edges.selectExpr("explode(array(a, b)) as node").distinct().selectExpr(
        "node", "node as root")
    turn = 0
    while left := edges.count():
        if left <= task_links:
            last = edges.coalesce(1).mapInArrow(_unite, "a long, up long")
            return stored(members.join(last, members.root == last.a, "left")
                          .select("node", F.coalesce("up", "root").alias("root")), "members")
        turn += 1
        both = edges.selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))")
        best = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("p"), "b")).alias("m"))
        joined = stored(best.select("a", F.when(F.xxhash64("a", F.lit(turn)) < F.col("m.p"), F.col("a"))
                                    .otherwise(F.col("m.b")).alias("up")), "joined")
        members = stored(members.join(joined, members.root == joined.a, "left")
                         .select("node", F.coalesce("up", "root").alias("root")), "members")
        up = joined.select(F.col("a").alias("k"), "up")
        edges = (edges.join(up, edges.a == up.k).select(F.col("up").alias("a"), "b"))
        edges = stored(edges.join(up, edges.b == up.k).select("a", F.col("up").alias("b"))
                       .where("a <> b").distinct(), "links")
    return members
