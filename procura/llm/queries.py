"""One function for each operator, over the tables in a folder.

``root`` holds the tables as ``<name>.parquet``.  Tokenizer files are looked for in
``TOKENIZER_DIR`` unless a folder is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import (
    collocations,
    decontamination,
    host_rules,
    languages,
    linear,
    manifest,
    near_duplicates,
    packing,
    repeated_passages,
    secrets,
    token_counts,
    url_rules,
)


#: Scores from which a document counts as toxic, and as of good quality.
TOXIC, GOOD_QUALITY = 0.3, 0.7


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> linear.NgramModel:
    """Learned from the labelled documents that aren't held out."""
    sample = linear.labelled_sample(documents, labels.where(linear.fold(F.col("doc_id"), 4) != 2), "toxic")
    return linear.fit(sample, linear.fit_toxicity)


def quality_model(documents: DataFrame, labels: DataFrame) -> linear.NgramModel:
    """Learned from the labelled documents that aren't held out."""
    sample = linear.labelled_sample(documents, labels.where(linear.fold(F.col("doc_id"), 4) != 2), "quality")
    return linear.fit(sample, linear.fit_quality)


def _scored(documents: DataFrame, model: linear.NgramModel, least: float) -> DataFrame:
    scored = documents.select("doc_id", linear.score(model, F.col("text")).alias("score"))
    held_out = F.coalesce(linear.fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = read(spark, root, "documents")
    return _scored(documents, toxicity_model(documents, read(spark, root, "labels")), TOXIC)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    documents = read(spark, root, "documents")
    return _scored(documents, quality_model(documents, read(spark, root, "labels")), GOOD_QUALITY)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(read(spark, root, "documents"))


def language(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    documents = read(spark, root, "documents")
    fold = linear.fold(F.col("doc_id"), 5)
    found = languages.language(languages.fit(documents.where(fold != 0)), F.col("text"))
    held_out = F.coalesce(fold == 0, F.lit(False))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def token_counts_by_document(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and tokens of each document, to plan how much of which source to train on."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    counted = read(spark, root, "documents").select("doc_id", token_counts.token_counts(F.col("text"), model).alias("found"))
    return counted.select("doc_id", "found.*")


def usual_words() -> secrets.Dictionary:
    return secrets.Dictionary.from_tokenizer(tokenizer_file("word_bpe_49k.json").read_text("utf-8"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document, by kind and as a list of spans."""
    found = read(spark, root, "documents").select("doc_id", secrets.secrets(F.col("text"), usual_words()).alias("found"))

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        of("guess").alias("n_guess"),
    )


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether it and its source pass."""
    judged = host_rules.judge(read(spark, root, "documents"), "source")
    return judged.select("doc_id", *host_rules.COUNTS, "base_failed", "kept", F.col("rate").alias("host_failure_rate"))


SITES = (
    url_rules.site_rule("org/", "allow"),
    url_rules.site_rule("example.org/es/", "block"),
    url_rules.site_rule("example.org/en/1", "block"),
    url_rules.site_rule("com/fr/", "allow"),
    url_rules.site_rule("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by their URLs."""
    return url_rules.judge(read(spark, root, "pages"), SITES)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers).read_text("utf-8"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier passage, and a digest of what is left."""
    found = repeated_passages.without_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and whether it notices lost line breaks.

    Every other document's digest is taken anew from its text without line breaks.
    """
    documents = read(spark, root, "documents")
    known = ("doc_id", "source", "lang", "n_chars")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    rows = documents.select(
        "doc_id",
        "source",
        manifest.digest(*map(F.col, known), F.col("text")).alias("leaf"),
        manifest.digest(*map(F.col, known), F.coalesce(damaged, "text")).alias("seen"),
    )
    proven = manifest.prove(rows, "source", "doc_id", "leaf").withColumn("folded_root", manifest.fold(F.col("seen"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.phrases(read(spark, root, "documents"))
