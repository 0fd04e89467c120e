"""Corpus operators as jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents.parquet`` (doc_id, text, source, ...), ``labels.parquet`` (doc_id, quality),
``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding). Each job works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    centroid_clusters,
    decontamination,
    exact_duplicates,
    language_model,
    middle_filling,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    sparse_suffixes,
    token_files,
)
from crashlens.llm.frames import shared_folder, word_count

END_ID = 2
#: Documents that language models are tested on: one in seven, by a hash of the id.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
TOKENIZER_NAME = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_scan.scan_secrets(table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that stand in several places, one row per passage."""
    return sparse_suffixes.shared_passages(table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each text under a neural model and under word counts."""
    return language_model.score_texts(table(spark, tables_dir, "documents"), HELD_OUT)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a hash of the others."""
    left = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return left.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    judged = quality_rules.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "n_digits", "n_capitals", "n_marks", "n_toxic_words")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document from the files."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, default_tokenizer(), END_ID)
    return token_files.describe_token_files(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, by target weights of the sources."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(documents)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, with a hash of its centroid."""
    found = centroid_clusters.cluster_vectors(table(spark, tables_dir, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and a hash of the text."""
    found = exact_duplicates.exact_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each text was rearranged for filling in the middle, with hashes of the result and of the text restored from it."""
    moved = middle_filling.restore_texts(middle_filling.move_middles(table(spark, tables_dir, "documents")))
    hashes = [F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)
