"""Landing raw CSV extracts as typed tables while their files keep arriving.

A stream watches for new files and reads no content. Each micro-batch then reads its files with ordinary CSV
scans, one for every different header, so that columns are matched by each file's own header. Its typed rows go
to a folder named by the batch id, which a replay after a failure replaces: no file is lost or counted twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.conversion import CSV_READ_OPTIONS, typed_columns

# Quoted fields may hold line breaks, so one task reads a whole file.
READING = {**CSV_READ_OPTIONS, "multiLine": "true"}
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_by_header(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """The typed rows of headed CSV files, each file's columns matched by its header; None without any header.

    Empty fields are NULL, and so are columns that a file lacks.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda path: tuple(spark.read.options(**READING).csv(path).columns), paths))
    parts = []
    for header in sorted(set(headers) - {()}):
        files = [path for path, names in zip(paths, headers) if names == header]
        schema = ", ".join(f"`{name}` string" for name in header)
        raw = spark.read.options(**READING).schema(schema).csv(files)
        filled = raw.select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in header])
        parts.append(filled.select(*typed_columns(filled)[0]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def land_csv_extract(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Adds the rows of all CSV files new in ``source`` to the table in ``target`` and returns the whole table."""

    def land(batch: DataFrame, batch_id: int) -> None:
        # Only the names of at most files_per_batch files.
        rows = read_by_header(spark, [row.path for row in batch.select("path").collect()])
        if rows is not None:
            rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    writer = files.load(source).select("path").writeStream.foreachBatch(land)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.option("mergeSchema", "true").parquet(target).drop("batch")
