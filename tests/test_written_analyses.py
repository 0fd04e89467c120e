"""Single analyses that write their result, failures inside the report, and reader options."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from crashlens import report_jobs
from crashlens.plans.approximate import approx_alcohol_zip_crashes
from crashlens.plans.insights import (
    ejection_deaths_by_body_style,
    fatalities_by_death_month,
    injury_severity_by_restraint,
)
from crashlens.plans.report import batch_report, write_analysis
from crashlens.sources.catalog import TableCatalog, TableSource
from crashlens.streaming.report_stream import refresh_report
from tests.conftest import as_bag, data_dir

JOBS = [
    report_jobs.male_fatality_crashes,
    report_jobs.two_wheeler_count,
    report_jobs.airbag_fatality_makes,
    report_jobs.licensed_hit_and_run,
    report_jobs.non_female_by_state,
    report_jobs.casualty_rank_band,
    report_jobs.top_ethnicity_by_body_style,
    report_jobs.alcohol_zip_codes,
    report_jobs.insured_severe_damage,
    report_jobs.speeding_makes,
]


def test_each_analysis_replaces_its_one_file(spark, tmp_path):
    spark.conf.set("spark.crashlens.report.dir", str(tmp_path))
    try:
        for n, job in enumerate(JOBS, 1):
            for _ in range(2 if n < 3 else 1):
                result = job(spark, data_dir("sf0.001"))
            files = glob.glob(str(tmp_path / f"Analysis_{n}" / "part-*"))
            assert len(files) == 1 and files[0].endswith(".csv")
            written = spark.read.option("header", "true").csv(str(tmp_path / f"Analysis_{n}"))
            text = result.select([F.col(c).cast("string") for c in result.columns])
            assert written.columns == result.columns
            assert as_bag(written.collect()) == as_bag(text.collect())
    finally:
        spark.conf.unset("spark.crashlens.report.dir")


def test_an_analysis_can_be_written_as_parquet(spark, tmp_path):
    tables = TableCatalog.from_folder(spark, data_dir("sf0.001")).crash_tables()
    result = write_analysis(tables, "Analysis_5", str(tmp_path / "states"), "parquet")
    assert as_bag(spark.read.parquet(str(tmp_path / "states")).collect()) == as_bag(result.collect())


@pytest.mark.parametrize("staged", [True, False])
def test_an_unreadable_table_fails_only_the_analyses_that_read_it(spark, tmp_path, staged):
    tables = TableCatalog.from_folder(spark, data_dir("sf0.001")).crash_tables()
    broken = F.udf(lambda x: 1 // 0, "string")
    tables.units = tables.units.withColumns({c: broken(c) for c in ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL")})
    folder = str(tmp_path / "staged") if staged else None
    status = batch_report(spark, tables, str(tmp_path / "out"), staging_folder=folder, only=["Analysis_1", "Analysis_2", "Analysis_5"])
    assert {r.analysis: r.succeeded for r in status.collect()} == {"Analysis_1": True, "Analysis_2": False, "Analysis_5": True}
    assert os.path.isdir(tmp_path / "out" / "Analysis_5")


def test_inferred_types_keep_the_header(spark, tmp_path):
    spark.range(3).selectExpr("id CRASH_ID", "'a' VIN").write.option("header", "true").csv(str(tmp_path / "t"))
    for catalog in (
        TableCatalog(spark, {"Units": TableSource(str(tmp_path / "t"), "csv", {"inferSchema": "true"})}),
        TableCatalog.from_config(
            spark, {"Units": {"Path": str(tmp_path / "t"), "Format": "csv", "Options": {"inferSchema": "true"}}}
        ),
    ):
        assert catalog.load("Units").dtypes == [("CRASH_ID", "int"), ("VIN", "string")]


def test_small_zip_codes_are_estimated_within_five_percent(spark):
    crashes = spark.range(2000).selectExpr("id zip", "explode(sequence(1, cast(2 + id % 39 as int))) n")
    keys = crashes.selectExpr("zip * 100 + n CRASH_ID", "1 UNIT_NBR", "cast(zip as string) DRVR_ZIP")
    units = keys.selectExpr(
        "CRASH_ID", "UNIT_NBR", *(f"'UNDER INFLUENCE - ALCOHOL' {c}" for c in ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"))
    )
    for row in approx_alcohol_zip_crashes(units, keys.unionAll(keys)).collect():
        exact = 2 + int(row.DRVR_ZIP) % 39
        assert abs(row.alcohol_crashes_estimate - exact) <= 0.05 * exact


def test_months_of_death_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.sql(
        "select 'KILLED' PRSN_INJRY_SEV_ID, timestamp_seconds(t) PRSN_DEATH_TIME from values (1577836800L), (-2177452800L), (null) v(t)"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            months = {str(r.death_month): r.killed_persons for r in fatalities_by_death_month(rows).collect()}
            assert months == {"2020-01-01": 1, "1901-01-01": 1, "None": 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_outcomes_by_restraint_and_ejection(spark):
    person = spark.createDataFrame(
        [(1, 1, "BELT", "KILLED", "NO"), (1, 2, "BELT", None, "NO"), (2, 1, None, "KILLED", "YES"), (9, 9, "BELT", "KILLED", "NO")],
        "CRASH_ID long, UNIT_NBR int, PRSN_REST_ID string, PRSN_INJRY_SEV_ID string, PRSN_EJCT_ID string",
    )
    shares = as_bag(injury_severity_by_restraint(person).collect())
    assert shares == as_bag([("BELT", "KILLED", 2, 2 / 3), ("BELT", None, 1, 1 / 3), (None, "KILLED", 1, 1.0)])
    # unit (1, 1) has an exact copy, which doesn't count, and an amended one, which does
    units = spark.createDataFrame(
        [(1, 1, "VAN", "RED"), (1, 1, "VAN", "RED"), (1, 1, "VAN", "BLU"), (1, 2, "VAN", "RED"), (2, 1, None, "RED")],
        "CRASH_ID long, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_COLOR_ID string",
    )
    deaths = as_bag(ejection_deaths_by_body_style(units, person).collect())
    assert deaths == as_bag([("VAN", "NO", 3, 2), (None, "YES", 1, 1)])


def test_a_refresh_recovers_from_writes_that_were_cut_short(spark, tmp_path):
    sources = {}
    for table in ("units", "primary_person", "charges", "damages"):
        os.makedirs(tmp_path / "in" / table)
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_path / "in" / table)
        sources[table] = str(tmp_path / "in" / table)
    for folder in ("Analysis_5", "_landed_rows", "_status"):
        os.makedirs(tmp_path / "out" / folder / "_temporary" / "0")
    folders = [str(tmp_path / name) for name in ("landed", "checkpoints", "out")]
    assert all(r.succeeded for r in refresh_report(spark, sources, *folders).collect())
    states = spark.read.option("header", "true").csv(str(tmp_path / "out" / "Analysis_5"))
    assert states.count() == report_jobs.non_female_by_state(spark, data_dir("sf0.001")).count()
