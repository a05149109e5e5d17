"""Corpus preparation in five stages, from raw documents to packed sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the last
return the columns of documents. ``run`` writes each result and reads it again, so
a lost executor costs one stage at most.

Every row is judged by its own text, so rows without a doc_id or with a repeated one
are filtered and masked like others, and further columns pass through every stage but
the last. Stages filter the texts where they are read instead of shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import decontaminate, packing, secrets, simhash, toxicity
from barforge.llm.tokens import tokenizer_spec
from barforge.session import scratch_path

# A filter must spare clean documents, so it rejects only what is more likely toxic than not.
TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents that the model trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the one row of the smallest id; a missing id comes last."""
    return simhash.without_near_duplicates(docs, distance=2, shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold exact or edited benchmark items."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace live-looking secrets in the texts; every document stays."""
    return secrets.without_live(docs, F.col("source"), F.concat_ws("/", "source", "lang"), length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_spec("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
