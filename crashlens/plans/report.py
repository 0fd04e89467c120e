"""The batch report: all ten analyses over one set of crash tables, each written to its folder.

The report checks the input columns first and refuses to start when any is missing. Distinct
unit rows, which eight analyses need, are computed once - one all-column deduplication per
report - narrowed to the columns the analyses read and staged as a Parquet table in the
session's shared checkpoint folder (or persisted, when no such folder is configured). Every
analysis then reads only its columns from that table. Each result is evaluated exactly once:
the write itself counts the rows it writes through an observation.

A failing analysis is recorded and the others still run. Every folder is replaced as a whole,
so running again after a stop part-way leaves the same, complete output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from crashlens.operators import distinct_rows
from crashlens.plans import analyses as a
from crashlens.schema import REQUIRED_COLUMNS, UNIT_KEY
from crashlens.sources.catalog import CrashTables, TableCatalog
from crashlens.sources.sinks import CSV_WRITE_OPTIONS, remove_staged, stage_table, was_written, write_single_file
from crashlens.sources.validation import require_input_columns

STATUS_SCHEMA = StructType(
    [
        StructField("analysis", StringType(), False),
        StructField("succeeded", BooleanType(), False),
        StructField("row_count", LongType(), True),
        StructField("error", StringType(), True),
    ]
)

# The tables each analysis reads: CrashTables field -> logical name.
UNITS, PERSON = {"units": "Units"}, {"person": "Primary_Person"}
ANALYSIS_TABLES = {
    "Analysis_1": PERSON,
    "Analysis_2": UNITS,
    "Analysis_3": UNITS | PERSON,
    "Analysis_4": UNITS | PERSON,
    "Analysis_5": PERSON,
    "Analysis_6": UNITS,
    "Analysis_7": UNITS | PERSON,
    "Analysis_8": UNITS | PERSON,
    "Analysis_9": UNITS | {"damages": "Damages"},
    "Analysis_10": UNITS | PERSON | {"charges": "Charges"},
}


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def report_plans(t: CrashTables, units_distinct: bool = False) -> dict[str, tuple[Callable[[], DataFrame], list[Column]]]:
    """Analysis name -> (builder of its lazy result, row order of its file)."""
    u, pp, c, d, ud = t.units, t.person, t.charges, t.damages, units_distinct
    return {
        "Analysis_1": (lambda: a.male_fatality_crashes(pp), [_asc("CRASH_ID")]),
        "Analysis_2": (lambda: a.two_wheeler_count(u, units_distinct=ud), []),
        "Analysis_3": (
            lambda: a.airbag_fatality_makes(u, pp, units_distinct=ud),
            [_desc("Number_of_Undeployed_Airbag"), _asc("VEH_MAKE_ID")],
        ),
        "Analysis_4": (lambda: a.licensed_hit_and_run(u, pp, units_distinct=ud), []),
        "Analysis_5": (
            lambda: a.non_female_by_state(pp),
            [_desc("Number_of_Accidents_No_Females"), _asc("DRVR_LIC_STATE_ID")],
        ),
        "Analysis_6": (
            lambda: a.casualty_rank_band(u, units_distinct=ud),
            [_desc("Number_of_Injuries_Deaths"), _asc("VEH_MAKE_ID")],
        ),
        "Analysis_7": (
            lambda: a.top_ethnicity_by_body_style(u, pp, units_distinct=ud),
            [_asc("VEH_BODY_STYL_ID"), _asc("PRSN_ETHNICITY_ID")],
        ),
        "Analysis_8": (
            lambda: a.alcohol_zip_codes(u, pp, units_distinct=ud),
            [_desc("Number_of_Alcohol_Crashes"), _asc("DRVR_ZIP")],
        ),
        "Analysis_9": (lambda: a.insured_severe_damage(u, d), []),
        "Analysis_10": (
            lambda: a.speeding_makes(u, pp, c, units_distinct=ud),
            [_desc("Number_of_Speeding_Offences"), _asc("VEH_MAKE_ID")],
        ),
    }


def run_analysis(
    name: str,
    build: Callable[[], DataFrame],
    order: list[Column],
    path: str,
    fmt: str = "csv",
    only_if_changed: bool = False,
) -> tuple:
    """Builds, writes and counts one analysis; returns its status row, never raises.

    With ``only_if_changed`` the result is kept (memory and disk) while it is compared with
    the rows already in ``path``; an unchanged folder is left as it is.
    """
    try:
        result = build()
        if not only_if_changed:
            return _write_counted(name, result, order, path, fmt)
        result = result.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if _matches_written(result, path, fmt):
                return (name, True, result.count(), None)
            return _write_counted(name, result, order, path, fmt)
        finally:
            result.unpersist()
    except Exception as exc:  # one failing analysis must not stop the others
        return (name, False, None, f"{type(exc).__name__}: {exc}")


def _write_counted(name: str, result: DataFrame, order: list[Column], path: str, fmt: str) -> tuple:
    observation = Observation(f"{name}-{uuid.uuid4().hex[:12]}")
    write_single_file(result, path, fmt, order, observation=observation)
    return (name, True, int(observation.get["rows"]), None)


def _matches_written(result: DataFrame, path: str, fmt: str) -> bool:
    """Whether ``path`` already holds exactly the rows of ``result`` (any order)."""
    spark = result.sparkSession
    if not was_written(spark, path):
        return False
    if fmt == "csv":
        written = spark.read.options(**CSV_WRITE_OPTIONS).csv(path)
        current = result.select([F.col(c).cast("string").alias(c) for c in result.columns])
    else:
        written = spark.read.format(fmt).load(path)
        current = result
    if written.columns != current.columns:
        return False
    return current.exceptAll(written).isEmpty() and written.exceptAll(current).isEmpty()


def write_analysis(tables: CrashTables, name: str, path: str, fmt: str = "csv") -> DataFrame:
    """Runs the analysis ``name`` (``Analysis_1`` to ``Analysis_10``), writes it as one file and returns it.

    The result is evaluated once and kept for the caller; ``path`` is replaced.
    """
    build, order = report_plans(tables)[name]
    result = build().persist(StorageLevel.MEMORY_AND_DISK)
    write_single_file(result, path, fmt, order)
    return result


def run_configured_analysis(catalog: TableCatalog, outputs: Mapping[str, Mapping[str, str]], name: str) -> DataFrame:
    """Runs one analysis by name, reading only its tables, and replaces its configured output.

    ``outputs`` maps analysis names to ``{"Path": ..., "Format": ...}``; the format is CSV when left out. An
    unknown name raises ``KeyError``.
    """
    if name not in ANALYSIS_TABLES or name not in outputs:
        raise KeyError(f"no analysis named {name!r}; configured: {sorted(set(outputs) & set(ANALYSIS_TABLES))}")
    tables = CrashTables(**{field: catalog.load(table) for field, table in ANALYSIS_TABLES[name].items()})
    return write_analysis(tables, name, outputs[name]["Path"], outputs[name].get("Format", "csv"))


def batch_report(
    spark: SparkSession,
    tables: CrashTables,
    output_root: str,
    staging_folder: str | None = None,
    fmt: str = "csv",
    only: list[str] | None = None,
    concurrency: int = 4,
    only_if_changed: bool = False,
    units_distinct: bool = False,
) -> DataFrame:
    """Runs the ten analyses, writes ``<output_root>/Analysis_N`` and returns their status rows.

    ``staging_folder`` is a folder every executor can reach, normally the session's
    ``spark.checkpoint.dir``; without one, the shared intermediate is persisted instead.
    ``only`` restricts the run to some analyses. ``concurrency`` analyses are submitted at once
    from driver threads, so small results do not leave the cluster idle between jobs. With
    ``only_if_changed`` a folder is rewritten only when its result differs from what it holds.
    ``units_distinct`` states that ``tables.units`` already holds each distinct row once (for
    example a table kept deduplicated by a stream), so no deduplication is run.
    """
    require_input_columns(
        {"units": tables.units, "primary_person": tables.person, "charges": tables.charges, "damages": tables.damages}
    )
    staged_paths: list[str] = []
    persisted: list[DataFrame] = []

    def share(df: DataFrame) -> DataFrame:
        if staging_folder:
            try:
                staged, path = stage_table(df, staging_folder)
            except Exception:  # an unreadable table: each analysis that reads it reports the error itself
                return df
            staged_paths.append(path)
            return staged
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(kept)
        return kept

    try:
        if units_distinct:
            shared_units = tables.units
        else:
            shared_units = share(distinct_rows(tables.units, UNIT_KEY).select(*REQUIRED_COLUMNS["units"]))
        person, charges, damages = tables.person, tables.charges, tables.damages
        if tables.row_oriented:
            # Parse each text source once; the analyses then scan narrow Parquet copies.
            person = share(person.select(*REQUIRED_COLUMNS["primary_person"]))
            charges = share(charges.select(*REQUIRED_COLUMNS["charges"]))
            damages = share(damages.select(*REQUIRED_COLUMNS["damages"]))
        shared = CrashTables(shared_units, person, charges, damages)
        plans = [
            (name, build, order)
            for name, (build, order) in report_plans(shared, units_distinct=True).items()
            if only is None or name in only
        ]
        root = output_root.rstrip("/")
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            futures = [
                pool.submit(run_analysis, name, build, order, f"{root}/{name}", fmt, only_if_changed)
                for name, build, order in plans
            ]
            statuses = [f.result() for f in futures]
    finally:
        for path in staged_paths:
            remove_staged(spark, path)
        for kept in persisted:
            kept.unpersist()
    return spark.createDataFrame(statuses, STATUS_SCHEMA)
