"""Writing results and staging shared intermediates.

Results of the analyses are small (top lists, per-state rankings), and each is delivered as one
headed CSV file in its own folder. ``repartition(1)`` puts a shuffle boundary before the single
writing task, so the work that produces the result stays parallel; only the final, small result
passes through one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# CSV options used in both directions: quotes escaped by doubling, outer spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_single_file(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order: Sequence[Column] = (),
    options: dict | None = None,
    observation: Observation | None = None,
) -> None:
    """Replaces ``path`` with one file holding ``df`` in ``order``; an empty CSV keeps its header.

    ``observation`` receives the number of rows written (metric ``rows``). It is taken in the
    writing stage itself, whose task results Spark applies once even when earlier stages are
    re-run after a lost executor.
    """
    single = df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    if observation is not None:
        single = single.observe(observation, F.count(F.lit(1)).alias("rows"))
    opts = dict(CSV_WRITE_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    single.write.format(fmt).mode("overwrite").options(**opts).save(path)


def stage_table(df: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """Writes ``df`` as Parquet under a new subfolder of ``folder`` and reads it back.

    The returned DataFrame has no lineage to recompute, and later readers get column pruning
    and pushed filters on it. Returns the table and the path, which the caller removes with
    :func:`remove_staged` once done.
    """
    path = f"{folder}/staged-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def was_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a write that was completed; one that was cut short leaves no ``_SUCCESS``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def remove_staged(spark: SparkSession, path: str) -> None:
    """Deletes a folder written by :func:`stage_table` in this run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
