"""Named jobs over a folder of tables; each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import (
    decontaminate, licenses, line_runs, packing, pages, records, secrets, simhash, topk, toxicity,
)
from barforge.llm.tokens import tokenizer_spec
from barforge.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, with its offending sentences.

    A quarter of the ids, chosen by checksum, is held out of training.
    """
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "offending")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document; each source owns one repository a language."""
    docs = _table(spark, base_dir, "documents")
    return secrets.digest(secrets.scan(docs, F.col("source"), F.concat_ws("/", "source", "lang")))


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token records and read them back with their index."""
    folder = scratch_path(spark, "token_records")
    records.write_records(_table(spark, base_dir, "documents"), f"{folder}/records",
                          tokenizer_spec("word_bpe_49k.json"), end_id=2)
    return records.write_index(spark, f"{folder}/records", f"{folder}/index").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), distance=2, shingle=3)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.detect(_table(spark, base_dir, "documents"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract(_table(spark, base_dir, "pages"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold exact or edited copies of benchmark items."""
    return decontaminate.contaminated(_table(spark, base_dir, "documents"),
                                      _table(spark, base_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, base_dir, "documents"), tokenizer_spec("byte_bpe_50k.json"), end_id=0)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that five or more of them share, kept in the last one only."""
    return line_runs.drop_repeated_lines(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
