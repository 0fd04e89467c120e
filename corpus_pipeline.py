"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, tables_dir) and returns the documents that it keeps, with the same
columns, whatever their names; the last returns the token files' contents by document. Between stages the documents
are written to the shared folder and read again, so that a lost executor costs one stage at most. Documents without an
id can't be told apart, so the stages for duplicates and benchmark passages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, token_files
from crashlens.llm.frames import shared_folder, stored, without, word_count


def _but(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``, with all their columns."""
    dropped = dropped.select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"] == F.col("_dropped"), "left_anti")


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    whole = documents.select("doc_id", "text", F.struct(*without(documents)).alias("document"))
    judged = quality_rules.judge_quality(whole, jobs.table(spark, tables_dir, "labels"), "document")
    return judged.where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    groups = stored(near_duplicates.near_duplicate_groups(documents), "near-duplicates")
    left = _but(documents, groups.where("not kept"))
    repeated = groups.where("kept and doc_id >= 0").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return left
    again = left.join(repeated.select(F.col("doc_id").alias("_again")), left["doc_id"] == F.col("_again"), "left_semi")
    return _but(left, repeated).unionAll(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(documents, jobs.table(spark, tables_dir, "benchmark"))
    return _but(documents, found.where(F.size("hit_words") > 0))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    whole = F.struct(*without(documents)).alias("document")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), whole)
    return mixing.take_copies(mixing.mix_sources(sized)).select("document.*")


def write_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token files and list their documents."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(documents, path, jobs.default_tokenizer(), jobs.END_ID)
    return token_files.describe_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    documents = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, sf_dir)
