"""The batch report, the named-table catalog, input validation and raw-extract conversion."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as a
from crashlens.plans.report import batch_report
from crashlens.sources.catalog import CrashTables, TableCatalog, TableSource, scan_named_tables
from crashlens.sources.conversion import convert_extracts
from crashlens.sources.sinks import CSV_WRITE_OPTIONS, write_single_file
from crashlens.sources.validation import MissingColumnsError, validate_input_columns
from tests.conftest import as_bag, data_dir
from tests.fixture_tables import fixture_tables


def _new(scratch, label):
    path = os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")
    return path


def _part_files(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def test_report_writes_every_analysis_once(spark, scratch):
    tables = TableCatalog.from_folder(spark, data_dir("sf0.001")).crash_tables()
    out = _new(scratch, "report")
    status = batch_report(spark, tables, out, staging_folder=spark.conf.get("spark.checkpoint.dir"))
    got = {r.analysis: r for r in status.collect()}
    assert list(got) == [f"Analysis_{i}" for i in range(1, 11)]
    assert all(r.succeeded and r.error is None for r in got.values())
    for name, r in got.items():
        files = _part_files(os.path.join(out, name))
        assert len(files) == 1
        with open(files[0]) as fh:
            lines = fh.read().splitlines()
        assert len(lines) == r.row_count + 1
    ten = spark.read.option("header", True).csv(os.path.join(out, "Analysis_10"))
    want = a.speeding_makes(tables.units, tables.person, tables.charges)
    assert [tuple(r) for r in ten.collect()] == [(m, str(n)) for m, n in want.collect()]
    # The staged intermediate is removed once the report is done.
    assert not glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "staged-*"))


def test_report_rerun_and_failures(spark, scratch):
    units, person, charges, damages = fixture_tables(spark)
    out = _new(scratch, "report-fail")
    broken = charges.withColumn("CHARGE", F.array(F.col("CHARGE")))
    tables = CrashTables(units, person, broken, damages)
    first = {r.analysis: r for r in batch_report(spark, tables, out).collect()}
    assert first["Analysis_10"].succeeded is False and first["Analysis_10"].row_count is None
    assert all(r.succeeded for n, r in first.items() if n != "Analysis_10")
    # A second run replaces every folder and gives the same rows.
    again = {r.analysis: r for r in batch_report(spark, tables, out).collect()}
    assert {n: r.row_count for n, r in again.items()} == {n: r.row_count for n, r in first.items()}
    empty = _part_files(os.path.join(out, "Analysis_1"))
    assert len(empty) == 1


def test_report_refuses_missing_columns(spark, scratch):
    units, person, charges, damages = fixture_tables(spark)
    tables = CrashTables(units.drop("VEH_HNR_FL"), person, charges, damages)
    with pytest.raises(MissingColumnsError, match="units.VEH_HNR_FL"):
        batch_report(spark, tables, _new(scratch, "report-missing"))


def test_validation_rows(spark):
    units, person, charges, damages = fixture_tables(spark)
    tables = {"units": units.drop("DEATH_CNT"), "primary_person": person.withColumnRenamed("DRVR_ZIP", "drvr_zip"),
              "charges": charges, "damages": damages}
    rows = {(r.table_name, r.column_name): r for r in validate_input_columns(spark, tables).collect()}
    assert len(rows) == 29
    assert rows[("units", "DEATH_CNT")].present is False and rows[("units", "DEATH_CNT")].found_type is None
    assert rows[("primary_person", "DRVR_ZIP")].present is True
    assert rows[("units", "CRASH_ID")].found_type == "bigint"


def test_catalog_scans_and_rejects_unknown_names(spark):
    cat = TableCatalog.from_folder(spark, data_dir("sf0.001"))
    got = {r.table_name: (r.row_count, r.column_count) for r in scan_named_tables(cat).collect()}
    assert set(got) == {"Charges", "Damages", "Endorse", "Primary_Person", "Units", "Restrict"}
    assert got["Units"] == (spark.read.parquet(os.path.join(data_dir("sf0.001"), "units.parquet")).count(), 37)
    with pytest.raises(KeyError):
        cat.load("Vehicles")


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up rows with sentinels, leading zeros, outer spaces, commas and quotes.
    df = spark.createDataFrame(
        [(1, " Texas", "07030", 'A "quoted", value'), (2, "NA", None, "OTHER  (EXPLAIN IN NARRATIVE)")],
        "CRASH_ID bigint, DRVR_LIC_STATE_ID string, DRVR_ZIP string, NOTE string",
    )
    path = _new(scratch, "csv")
    write_single_file(df, path, "csv", [F.col("CRASH_ID")])
    cat = TableCatalog(spark, {"T": TableSource(path, "csv", {"header": "true", "escape": '"'})})
    back = cat.load("T").collect()
    # Known columns are typed by name; every other column stays text exactly as written.
    assert [tuple(r) for r in back] == [(1, " Texas", "07030", 'A "quoted", value'),
                                         (2, "NA", None, "OTHER  (EXPLAIN IN NARRATIVE)")]


def test_conversion_types_by_name_and_counts_failures(spark, scratch):
    root = _new(scratch, "convert")
    raw = os.path.join(root, "raw", "primary_person.csv")
    os.makedirs(os.path.dirname(raw))
    # Made-up extract: columns in an unusual order, one unparsable age and one unparsable time.
    with open(raw, "w") as fh:
        fh.write("PRSN_AGE,DRVR_ZIP,CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_DEATH_TIME,DRVR_LIC_STATE_ID\n")
        fh.write("34,07030,10000001,1,1,2021-03-04T05:06:07.000Z,NA\n")
        fh.write("abc,,10000002,1,1,not a time, Texas\n")
        fh.write(",76010,10000003,2,1,,Texas\n")
    stats = convert_extracts(spark, {"primary_person": raw}, os.path.join(root, "typed")).collect()
    assert [tuple(r) for r in stats] == [("primary_person", 3, 2)]
    typed = spark.read.parquet(os.path.join(root, "typed", "primary_person.parquet"))
    types = dict(typed.dtypes)
    assert types["CRASH_ID"] == "bigint" and types["PRSN_AGE"] == "int" and types["DRVR_ZIP"] == "string"
    assert types["PRSN_DEATH_TIME"] == "timestamp"
    rows = as_bag(typed.select("CRASH_ID", "PRSN_AGE", "DRVR_ZIP", "DRVR_LIC_STATE_ID").collect())
    assert rows == [(10000001, 34, "07030", "NA"), (10000002, None, None, " Texas"), (10000003, None, "76010", "Texas")]


def test_conversion_of_sample_extracts_is_lossless(spark, scratch):
    root = _new(scratch, "convert-sample")
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "units.parquet"))
    csv = os.path.join(root, "units.csv")
    src.write.options(**CSV_WRITE_OPTIONS).csv(csv)
    stats = convert_extracts(spark, {"units": csv}, os.path.join(root, "typed")).collect()
    assert [tuple(r) for r in stats] == [("units", src.count(), 0)]
    back = spark.read.parquet(os.path.join(root, "typed", "units.parquet"))
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_unchanged_results_are_not_rewritten(spark, scratch):
    units, person, charges, damages = fixture_tables(spark)
    out = _new(scratch, "report-changed")
    tables = CrashTables(units, person, charges, damages)
    batch_report(spark, tables, out)
    before = {n: _part_files(os.path.join(out, n)) for n in ("Analysis_2", "Analysis_10")}
    more = charges.union(charges.limit(1))
    status = {r.analysis: r for r in batch_report(spark, CrashTables(units, person, more, damages), out,
                                                  only_if_changed=True).collect()}
    assert all(r.succeeded for r in status.values())
    assert _part_files(os.path.join(out, "Analysis_2")) == before["Analysis_2"]
    assert _part_files(os.path.join(out, "Analysis_10")) != before["Analysis_10"]
    assert status["Analysis_10"].row_count == 3


def test_column_profile_of_empty_table(spark):
    from crashlens.plans.quality import column_profile

    units = fixture_tables(spark)[0].limit(0)
    rows = column_profile(units).collect()
    assert len(rows) == len(units.columns)
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)


def test_empty_result_keeps_its_header(spark, scratch):
    units, person, charges, damages = (df.limit(0) for df in fixture_tables(spark))
    out = _new(scratch, "report-empty")
    status = {r.analysis: r for r in batch_report(spark, CrashTables(units, person, charges, damages), out).collect()}
    assert status["Analysis_1"].row_count == 0 and status["Analysis_2"].row_count == 1
    files = _part_files(os.path.join(out, "Analysis_1"))
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.read().splitlines() == ["CRASH_ID,Number_of_Males_Killed"]


def test_report_over_csv_extracts_matches_parquet(spark, scratch):
    root = _new(scratch, "csv-report")
    for stem in ("units", "primary_person", "charges", "damages", "endorsements", "restrictions"):
        src = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{stem}.parquet"))
        src.write.options(**CSV_WRITE_OPTIONS).csv(os.path.join(root, "csv", f"{stem}.csv"))
    csv_tables = TableCatalog.from_folder(spark, os.path.join(root, "csv"), "csv").crash_tables()
    assert csv_tables.row_oriented
    assert dict(csv_tables.units.dtypes)["TOT_INJRY_CNT"] == "int"
    staging = spark.conf.get("spark.checkpoint.dir")
    from_csv = batch_report(spark, csv_tables, os.path.join(root, "from-csv"), staging_folder=staging)
    parquet_tables = TableCatalog.from_folder(spark, data_dir("sf0.001")).crash_tables()
    from_parquet = batch_report(spark, parquet_tables, os.path.join(root, "from-parquet"), staging_folder=staging)
    assert as_bag(from_csv.collect()) == as_bag(from_parquet.collect())
    for i in range(1, 11):
        a_rows = spark.read.option("header", True).csv(os.path.join(root, "from-csv", f"Analysis_{i}")).collect()
        b_rows = spark.read.option("header", True).csv(os.path.join(root, "from-parquet", f"Analysis_{i}")).collect()
        assert as_bag(a_rows) == as_bag(b_rows), i


def test_report_files_are_in_ranking_order(spark, scratch):
    out = _new(scratch, "report-order")
    tables = TableCatalog.from_folder(spark, data_dir("sf0.01")).crash_tables()
    batch_report(spark, tables, out, only=["Analysis_5", "Analysis_10"])
    for name, col in (("Analysis_5", 1), ("Analysis_10", 1)):
        with open(_part_files(os.path.join(out, name))[0]) as fh:
            counts = [int(line.rsplit(",", 1)[col]) for line in fh.read().splitlines()[1:]]
        assert counts == sorted(counts, reverse=True) and counts
    assert sorted(os.listdir(out)) == ["Analysis_10", "Analysis_5"]
