"""Line deduplication over levelled, sorted runs of line hashes.

Documents are read once into (document, line hash) rows and taken in batches of
falling ids. A batch is counted by line and merge-anti-joined with the runs of earlier
batches: a line that they already hold in enough documents needs no more counting. What
is left becomes a sorted run of its own. Two runs of a level are merged into one of the
next, so n batches leave about log2(n) runs. Runs are bucketed tables, sorted by hash:
joining and merging them moves only the new batch.

A line is known by its text without white space at both ends and with A-Z in lower case.
Lines found in ``min_docs`` documents stay in the document of the largest id alone; lines
shorter than ``min_chars`` always stay. Null and empty texts are one empty line. Rows
that share an id are one document. Rows without an id keep all their lines and do not
count. An empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.stored import lookup, stored
from barforge.session import scratch_path

ENDS = "\t\n\x0b\x0c\r "
BATCHES = 4


class LineRuns:
    """Sorted runs of (key, docs, last): a line's hash, its number of documents and the largest id of them."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []
        self.tables: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", scratch_path(self.spark, name)).saveAsTable(name))
        self.tables.append(name)
        return name

    def _merged(self, a: str, b: str) -> DataFrame:
        left, right = (self.spark.table(t).alias(s) for t, s in ((a, "a"), (b, "b")))
        return left.join(right, "key", "full").select(
            "key", (F.coalesce("a.docs", F.lit(0)) + F.coalesce("b.docs", F.lit(0))).alias("docs"),
            F.greatest("a.last", "b.last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Count a batch of (key, doc_id) rows; its ids must lie below those of earlier batches."""
        own = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
        for run in filter(None, self.levels):
            known = self.spark.table(run).where(F.col("docs") >= self.min_docs)
            own = own.join(known.select("key"), "key", "left_anti")
        run, level = self._write(own), 0
        while level < len(self.levels) and self.levels[level]:
            run, self.levels[level] = self._write(self._merged(self.levels[level], run)), None
            level += 1
        self.levels[level:level + 1] = [run]

    def frequent(self) -> DataFrame:
        """(key, last) of the lines that enough documents hold; ends the use of the runs."""
        left = [run for run in self.levels if run]
        while len(left) > 1:
            left.append(self._write(self._merged(left.pop(0), left.pop(0))))
        found = lookup(self.spark.table(left[0]).where(F.col("docs") >= self.min_docs).select("key", "last"),
                       "frequent_lines")
        for name in self.tables:  # the files stay in the session's shared folder
            self.spark.sql(f"DROP TABLE {name}")
        return found


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, row, key, lines): each long line's hash with its line numbers, once a row of (doc_id, row, text)."""
    import xxhash

    def run(batches):
        for batch in batches:
            out: list[tuple] = []
            for doc, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                found: dict[bytes, list[int]] = {}
                for number, line in enumerate(text.split("\n")):
                    if len(line) >= min_chars and len(line := line.strip(ENDS)) >= min_chars:
                        key = xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower())
                        found.setdefault(key, []).append(number)
                out.extend((doc, row, key, lines) for key, lines in found.items())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32())))], ["doc_id", "row", "key", "lines"])

    return docs.where("doc_id is not null and text is not null").mapInArrow(
        run, "doc_id long, row long, key binary, lines array<int>")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = BATCHES,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept): the text without the lines that many documents share."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    shares = [1 - i / batches for i in range(1, batches)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None
    batch = sum((F.col("doc_id") <= F.lit(cut)).cast("int") for cut in cuts or []) + F.lit(0)
    path = scratch_path(spark, "document_lines")
    line_keys(rows.select("doc_id", "row", "text"), min_chars).withColumn("batch", batch).write.partitionBy(
        "batch").parquet(path)
    lines = spark.read.schema("doc_id long, row long, key binary, lines array<int>, batch int").parquet(path)
    runs = LineRuns(spark, min_docs)
    for number in range(len(cuts or []) + 1):
        runs.add(lines.where(F.col("batch") == number))
    dropped = stored(lines.join(runs.frequent(), "key").where("doc_id < last").groupBy("doc_id", "row").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")), "dropped_lines")
    # The lambda's variable holds the split text, which every kept line number looks up.
    kept = F.expr("""transform(array(split(text, '\\n', -1)), parts -> array_join(transform(
        array_except(sequence(0, size(parts) - 1), lines), i -> parts[i]), '\\n'))[0]""")
    text = F.coalesce("text", F.lit(""))
    return rows.join(dropped, ["doc_id", "row"], "left").select(
        "doc_id", (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
        .alias("n_lines"), F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("lines").isNull(), text).otherwise(kept).alias("kept"))
