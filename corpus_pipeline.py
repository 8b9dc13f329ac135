"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before kept,
and the folder with the other tables.  All but the last return documents with the same
columns.  ``run`` writes what each stage returns and reads it for the next, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import decontamination, linear, near_duplicates, packing, queries, secrets
from procura.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(linear.score(model, F.col("text")) >= queries.GOOD_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.without_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_items(docs, queries.read(spark, sf_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    masked = docs.withColumn("text", secrets.masked(F.col("text"), queries.usual_words()))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json").read_text("utf-8"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("secret masking", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
