"""Raw CSV extracts: landed as they arrive, read with inferred types, and analysed from a configuration."""

from __future__ import annotations

import datetime
import os

import pytest

from crashlens.plans.report import run_configured_analysis
from crashlens.sources.catalog import TableCatalog
from crashlens.sources.inference import infer_extract_types
from crashlens.streaming.csv_landing import land_csv_extract
from crashlens.streaming.incremental import distinct_units_stream
from tests.conftest import as_bag
from tests.fixture_tables import fixture_tables


def write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)


def test_files_are_landed_once_by_their_own_header(spark, tmp_path):
    source, table, checkpoint = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    write(source, "a.csv", 'CRASH_ID,CHARGE,PRSN_DEATH_TIME\n1," a, ""b""\nc ",2016-01-02 03:04:05\nx,007,\n')
    write(source, "empty.csv", "")
    first = land_csv_extract(spark, str(source), table, checkpoint)
    assert dict(first.dtypes) == {"CRASH_ID": "bigint", "CHARGE": "string", "PRSN_DEATH_TIME": "timestamp"}
    write(source, "b.csv", 'CHARGE,CRASH_ID\n"",2\n007,3\n')
    rows = [
        (1, ' a, "b"\nc ', datetime.datetime(2016, 1, 2, 3, 4, 5)),
        (2, None, None),
        (3, "007", None),
        (None, "007", None),
    ]
    for _ in range(2):
        landed = land_csv_extract(spark, str(source), table, checkpoint)
        assert as_bag(landed.select("CRASH_ID", "CHARGE", "PRSN_DEATH_TIME").collect()) == rows


def test_streams_run_on_landed_extracts(spark, tmp_path):
    source, table = tmp_path / "in", str(tmp_path / "table")
    for name, text in (("a.csv", "CRASH_ID,UNIT_NBR,VIN\n1,1,007\n1,1,007\n"), ("b.csv", "VIN,UNIT_NBR,CRASH_ID\n007,1,1\n,2,1\n")):
        write(source, name, text)
        landed = land_csv_extract(spark, str(source), table, str(tmp_path / "landing"))
        units = distinct_units_stream(
            spark, f"{table}/*", str(tmp_path / "units"), str(tmp_path / "progress"), source_schema=landed.schema
        )
    assert as_bag(units.select("CRASH_ID", "UNIT_NBR", "VIN").collect()) == [(1, 1, "007"), (1, 2, None)]


def test_a_batch_cut_short_is_written_again(spark, tmp_path):
    source, table, checkpoint = tmp_path / "in", tmp_path / "table", tmp_path / "checkpoint"
    write(source, "a.csv", "CRASH_ID\n1\n")
    land_csv_extract(spark, str(source), str(table), str(checkpoint))
    # As after a stop between writing the rows and committing the batch.
    for name in ("0", ".0.crc"):
        os.remove(checkpoint / "commits" / name)
    assert land_csv_extract(spark, str(source), str(table), str(checkpoint)).collect() == [(1,)]


def test_inferred_types(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        "ZIP,MIXED,BIG,HUGE,RATE,DAY,FLAG,NONE,WORD\n"
        "07030,1,3000000000,99999999999999999999,0.5,2016-01-02,True,,1.5\n"
        "0,UNKNOWN,1,1,00.5,2016-01-03,false,,NaN\n"
    )
    found = {r.column_name: (r.inferred_type, r.altered_values) for r in infer_extract_types(spark, {"t": str(path)}).collect()}
    assert found == {
        "ZIP": ("int", 1), "MIXED": ("string", 0), "BIG": ("bigint", 0), "HUGE": ("double", 0), "RATE": ("double", 1),
        "DAY": ("date", 0), "FLAG": ("boolean", 0), "NONE": ("string", 0), "WORD": ("string", 0),
    }


def test_configured_analysis_reads_only_its_tables(spark, tmp_path):
    units = fixture_tables(spark)[0]
    units.write.option("header", "true").option("sep", ";").csv(str(tmp_path / "units"))
    catalog = TableCatalog.from_config(
        spark,
        {"Units": {"Path": str(tmp_path / "units"), "Format": "csv", "Options": {"sep": ";"}},
         "Primary_Person": {"Path": str(tmp_path / "missing")}},
    )
    outputs = {"Analysis_2": {"Path": str(tmp_path / "out"), "Format": "parquet"}}
    for _ in range(2):
        run_configured_analysis(catalog, outputs, "Analysis_2")
        assert spark.read.parquet(str(tmp_path / "out")).collect() == [(4,)]
    for unknown in ("Analysis_11", "Analysis_1"):
        with pytest.raises(KeyError, match=unknown):
            run_configured_analysis(catalog, outputs, unknown)
