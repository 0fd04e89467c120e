"""Run one report analysis as a job that also writes its result.

Each job takes (spark, tables_dir), runs its analysis once, replaces ``<report folder>/Analysis_N`` with a
single headed CSV file and returns the result. The report folder is the session's setting
``spark.crashlens.report.dir``, or ``crashlens-report`` below ``spark.checkpoint.dir``. For the lazy results
alone, use :mod:`crashlens.jobs`.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import label_spellings
from crashlens.plans.report import ANALYSIS_TABLES, run_configured_analysis, write_analysis
from crashlens.schema import TABLE_FILES
from crashlens.sources.catalog import TableCatalog


def report_folder(spark: SparkSession) -> str:
    """Where results go; a local session without settings gets a new temporary folder."""
    if folder := spark.conf.get("spark.crashlens.report.dir", None):
        return folder.rstrip("/")
    if shared := spark.conf.get("spark.checkpoint.dir", None):
        return f"{shared.rstrip('/')}/crashlens-report"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="crashlens-report-")
    raise ValueError("set spark.crashlens.report.dir to the folder for the results")


def _run(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    tables = TableCatalog.from_folder(spark, tables_dir).crash_tables()
    return write_analysis(tables, name, f"{report_folder(spark)}/{name}")


def male_fatality_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_1")


def two_wheeler_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_2")


def airbag_fatality_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_3")


def licensed_hit_and_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_4")


def non_female_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_5")


def casualty_rank_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_6")


def top_ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_7")


def alcohol_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_8")


def insured_severe_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_9")


def speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "Analysis_10")


def configured_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each analysis alone, every second one to Parquet instead of CSV, and describe what its output holds."""
    root = report_folder(spark)
    outputs = {
        name: {"Path": f"{root}/single/{name.lower()}", "Format": "csv" if number % 2 else "parquet"}
        for number, name in enumerate(ANALYSIS_TABLES, start=1)
    }
    catalog = TableCatalog.from_folder(spark, tables_dir)
    found = None
    for name, output in outputs.items():
        run_configured_analysis(catalog, outputs, name).unpersist()
        written = spark.read.format(output["Format"]).option("header", "true").load(output["Path"])
        part = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("analysis"),
            F.lit(output["Format"]).alias("output_format"),
            F.array(*[F.lit(column) for column in written.columns]).alias("column_names"),
            "row_count",
        )
        found = part if found is None else found.unionByName(part)
    return found


def unify_label_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all six tables with one spelling per label to ``unified`` in the report folder; returns what changed."""
    catalog = TableCatalog.from_folder(spark, tables_dir)
    tables = {stem: catalog.load(name) for name, stem in TABLE_FILES.items()}
    return label_spellings.unify_label_spellings(tables, f"{report_folder(spark)}/unified")
