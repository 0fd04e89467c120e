"""Run the batch report from the command line or ``spark-submit``.

    python -m crashlens --tables s3://bucket/extracts --output s3://bucket/report
    spark-submit crashlens/__main__.py --config tables.json --output /data/report

``--tables`` names a folder of Parquet extracts (``units.parquet``, ...); ``--config`` names a
JSON file mapping logical table names to ``{"Path": ..., "Format": ...}``. The status rows are
printed as JSON lines; the exit code is 1 when any analysis failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from crashlens.plans.report import batch_report
from crashlens.sources.catalog import TableCatalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description="Write the ten road-safety analyses.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the extracts as <name>.<format>")
    source.add_argument("--config", help="JSON file: logical name -> {Path, Format}")
    parser.add_argument("--format", default="parquet", help="file format of --tables (default parquet)")
    parser.add_argument("--output", required=True, help="folder receiving Analysis_1 .. Analysis_10")
    parser.add_argument("--concurrency", type=int, default=4, help="analyses submitted at once")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("crashlens-report").getOrCreate()
    if args.tables:
        catalog = TableCatalog.from_folder(spark, args.tables, args.format)
    else:
        with open(args.config) as fh:
            catalog = TableCatalog.from_config(spark, json.load(fh))
    staging = spark.conf.get("spark.checkpoint.dir", None)
    status = batch_report(spark, catalog.crash_tables(), args.output, staging_folder=staging,
                          concurrency=args.concurrency).collect()
    for row in status:
        print(json.dumps(row.asDict()))
    return 0 if all(row.succeeded for row in status) else 1


if __name__ == "__main__":
    sys.exit(main())
