"""Keeping the ten report results current as new crash extract files land.

Each of the four tables is ingested by its own file stream into a landing table (a Parquet
file sink: exactly-once appends, progress in a checkpoint). Units land deduplicated: the stream
appends a row only the first time it is seen, so a refresh never re-runs the all-column
deduplication over everything landed so far. Whenever any stream brought new
rows, the analyses that read a grown table run again over the landed tables, and each result
folder whose result changed is rewritten; the status rows are kept next to the results. After the last file has been
ingested, the folders hold what a batch run over the union of all files writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.report import STATUS_SCHEMA, batch_report
from crashlens.schema import REQUIRED_COLUMNS, column_type
from crashlens.sources.catalog import CrashTables
from crashlens.sources.sinks import path_exists, was_written
from crashlens.streaming.incremental import append_new_distinct_rows, file_stream

# Logical role of each landed table in the report.
REPORT_TABLES = ("units", "primary_person", "charges", "damages")

# The tables each report analysis reads; an analysis is recomputed only when one of them grew.
ANALYSIS_INPUTS = {
    "Analysis_1": ("primary_person",),
    "Analysis_2": ("units",),
    "Analysis_3": ("units", "primary_person"),
    "Analysis_4": ("units", "primary_person"),
    "Analysis_5": ("primary_person",),
    "Analysis_6": ("units",),
    "Analysis_7": ("units", "primary_person"),
    "Analysis_8": ("units", "primary_person"),
    "Analysis_9": ("units", "damages"),
    "Analysis_10": ("units", "primary_person", "charges"),
}


def land_new_files(spark: SparkSession, source: str, landing: str, checkpoint: str, distinct: bool = False) -> int:
    """Appends the rows of files not yet seen in ``source`` to ``landing``.

    Returns the number of rows read (0 with ``distinct``, where only rows never seen before in
    any file are appended, so ``landing`` holds each distinct row once). Refresh decisions use
    landed row counts, not this number.
    """
    if not _has_files(spark, source):
        return 0
    stream = file_stream(spark, source)
    if distinct:
        append_new_distinct_rows(stream, landing, checkpoint)
        return 0
    query = (
        stream.writeStream.format("parquet")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(int(progress.get("numInputRows", 0)) for progress in query.recentProgress)


def _empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A table none of whose files have arrived yet: no rows, the columns the analyses read."""
    fields = ", ".join(f"{c} {column_type(c)}" for c in REQUIRED_COLUMNS[table])
    return spark.createDataFrame([], fields)


def _has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists and holds at least one data file (names not starting with _ or .)."""
    if not path_exists(spark, folder):
        return False
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def refresh_report(
    spark: SparkSession,
    sources: Mapping[str, str],
    landing_root: str,
    checkpoint_root: str,
    output_root: str,
    staging_folder: str | None = None,
) -> DataFrame:
    """Ingests new files of the four tables and refreshes the analyses they feed.

    ``sources`` maps ``units``, ``primary_person``, ``charges`` and ``damages`` to the folders
    their files land in; a table none of whose files has arrived yet counts as empty. Returns
    the status rows of the report that the folders now hold.
    """
    for table in REPORT_TABLES:
        land_new_files(
            spark, sources[table], f"{landing_root}/{table}", f"{checkpoint_root}/{table}",
            distinct=(table == "units"),
        )
    root = output_root.rstrip("/")
    status_path, seen_path = f"{root}/_status", f"{root}/_landed_rows"
    # Rows landed per table now, against the counts the last completed refresh saw. Landing
    # only appends, so a table grew exactly when its count did; a stop between landing and
    # refreshing is caught up on the next call.
    landed_rows = {
        t: spark.read.parquet(f"{landing_root}/{t}").count() if path_exists(spark, f"{landing_root}/{t}") else 0
        for t in REPORT_TABLES
    }
    seen = {}
    if was_written(spark, seen_path):
        seen = {r.table_name: r.rows for r in spark.read.parquet(seen_path).collect()}
    previous = {}
    if was_written(spark, status_path):
        previous = {r.analysis: r for r in spark.read.schema(STATUS_SCHEMA).parquet(status_path).collect()}
    grown = {t for t in REPORT_TABLES if seen.get(t) != landed_rows[t]}
    affected = [
        name for name, inputs in ANALYSIS_INPUTS.items()
        if name not in previous or not previous[name].succeeded or grown.intersection(inputs)
    ]
    if affected:
        landed = {
            t: spark.read.parquet(f"{landing_root}/{t}") if path_exists(spark, f"{landing_root}/{t}")
            else _empty_table(spark, t)
            for t in REPORT_TABLES
        }
        tables = CrashTables(landed["units"], landed["primary_person"], landed["charges"], landed["damages"])
        fresh = {
            r.analysis: r
            for r in batch_report(
                spark, tables, output_root, staging_folder, only=affected, only_if_changed=True, units_distinct=True
            ).collect()
        }
        rows = [tuple(fresh[n] if n in fresh else previous[n]) for n in ANALYSIS_INPUTS]
        spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(status_path)
    spark.createDataFrame(list(landed_rows.items()), "table_name string, rows long").coalesce(1).write.mode(
        "overwrite"
    ).parquet(seen_path)
    return _read_status(spark, status_path)


def _read_status(spark: SparkSession, path: str) -> DataFrame:
    """The stored status rows, Analysis_1 to Analysis_10 in order."""
    number = F.regexp_extract("analysis", r"(\d+)$", 1).cast("int")
    return spark.read.schema(STATUS_SCHEMA).parquet(path).orderBy(number)
