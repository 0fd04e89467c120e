"""Converting raw text extracts (headed CSV) into typed columnar tables.

Columns are bound by header name, never by position, and every column is first read as text;
known columns are then cast by name with ``try_cast``, so a value that does not parse becomes
NULL while its row stays. Sentinels such as ``NA``, leading zeros and inner spaces survive,
because text columns are never cast. Each table is read once: the row count and the number of
fields that failed to parse are observed while the Parquet table is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crashlens.schema import column_type

# Reading raw extracts: header names the columns, no inference, doubled quotes, spaces kept.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "mode": "PERMISSIVE",
}

CONVERSION_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_written", LongType(), False),
        StructField("null_after_cast", LongType(), False),
    ]
)


def typed_columns(raw: DataFrame) -> tuple[list, object]:
    """Cast expressions for every column and an expression counting fields that failed to parse."""
    casts, failed = [], F.lit(0)
    for name in raw.columns:
        target = column_type(name)
        if target == "string":
            casts.append(F.col(name))
            continue
        typed = F.col(name).try_cast(target)
        casts.append(typed.alias(name))
        failed = failed + (F.col(name).isNotNull() & typed.isNull()).cast("int")
    return casts, failed


def convert_extract(
    spark: SparkSession, source: str, target: str, name: str, options: Mapping[str, str] | None = None
) -> tuple[str, int, int]:
    """Reads one headed CSV extract, types it, writes Parquet at ``target`` (replacing it).

    ``options`` adds or overrides CSV reader options, for example ``multiLine`` for extracts
    whose quoted fields hold line breaks.
    """
    raw = spark.read.options(**{**CSV_READ_OPTIONS, **dict(options or {})}).csv(source)
    casts, failed = typed_columns(raw)
    observation = Observation(f"convert-{name}-{uuid.uuid4().hex[:12]}")
    typed = (
        raw.select(*casts, failed.alias("_failed"))
        .observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("_failed"), F.lit(0)).cast("bigint").alias("failed"),
        )
        .drop("_failed")
    )
    typed.write.mode("overwrite").parquet(target)
    metrics = observation.get
    return name, int(metrics["rows"]), int(metrics["failed"])


def convert_extracts(
    spark: SparkSession,
    sources: Mapping[str, str],
    target_folder: str,
    options: Mapping[str, str] | None = None,
    concurrency: int = 3,
) -> DataFrame:
    """Converts each ``name -> csv path`` to ``<target_folder>/<name>.parquet``.

    Returns one row per table: rows written and fields that became NULL when cast. Up to
    ``concurrency`` tables are converted at once, each as its own Spark job.
    """
    root = target_folder.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [
            pool.submit(convert_extract, spark, path, f"{root}/{name}.parquet", name, options)
            for name, path in sources.items()
        ]
        rows = [f.result() for f in futures]
    return spark.createDataFrame(rows, CONVERSION_SCHEMA)
