"""Histories, report changes, label spellings and percentiles over successive deliveries, against plain Python."""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from crashlens.plans import history, label_spellings
from crashlens.plans.report import report_plans
from crashlens.plans.report_changes import report_changes, report_entries
from crashlens.sources.catalog import CrashTables
from crashlens.sources.inference import fields_span_lines, infer_extract_types
from crashlens.streaming.percentiles import alcohol_test_percentiles
from tests.conftest import as_bag, data_dir
from tests.fixture_tables import fixture_tables
from tests.test_plans import final_plan

ROW = "CRASH_ID long, UNIT_NBR int, VIN string, n int"


def runs(deliveries):
    """Unbroken runs of equal rows for each key."""
    found = []
    for key in {k for d in deliveries for k in d}:
        held = [None, *[d.get(key) for d in deliveries], None]
        for i in range(1, len(held) - 1):
            if held[i] is None or held[i] == held[i - 1]:
                continue
            last = next(j for j in range(i, len(held)) if held[j] != held[i]) - 1
            current = last == len(deliveries)
            found.append((
                *key, *held[i], i, None if current else last, "added" if held[i - 1] is None else "changed",
                None if current else "withdrawn" if held[last + 1] is None else "changed",
            ))
    return as_bag(found)


def test_history_of_random_deliveries(spark, tmp_path):
    rng = np.random.default_rng(2)
    folder, deliveries = str(tmp_path), []
    for number in range(1, 6):
        keys = [(int(c), int(u)) for c in range(12) for u in range(2) if rng.random() < 0.7]
        deliveries.append({k: (None if rng.random() < 0.3 else "v", int(rng.integers(0, 2))) for k in keys})
        if number == 4:
            deliveries[-1] = {}
        rows = spark.createDataFrame([(*k, *v) for k, v in deliveries[-1].items()], ROW)
        assert history.apply_delivery(rows, folder, number)
        # As after a stop before the delivery was finished.
        os.remove(f"{folder}/ended/delivery={number}/_SUCCESS")
        assert len(history.read_history(spark, folder, rows.schema).where(f"first_delivery = {number}").collect()) == 0
        assert history.apply_delivery(rows, folder, number)
        assert not history.apply_delivery(rows.limit(0), folder, number)
        assert as_bag(history.read_history(spark, folder, rows.schema).collect()) == runs(deliveries)
    with pytest.raises(ValueError, match="delivery 6"):
        history.apply_delivery(rows, folder, 7)


def test_history_finds_changes_without_joining_whole_rows(spark, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().toString())
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    row = "CRASH_ID long, UNIT_NBR int, a string, b string"
    first, second = [(1, 1, None, "x"), (2, 1, "y", None)], [(1, 1, "x", None), (2, 1, "y", None)]
    for number, rows in enumerate((first, second), 1):
        history.apply_delivery(spark.createDataFrame(rows, row), str(tmp_path), number)
    assert "getbit(" in plans[2]
    found = history.read_history(spark, str(tmp_path), spark.createDataFrame(first, row).schema)
    assert as_bag(found.collect()) == as_bag([
        (1, 1, None, "x", 1, 1, "added", "changed"),
        (1, 1, "x", None, 2, None, "changed", None),
        (2, 1, "y", None, 1, None, "added", None),
    ])


def test_report_changes_are_the_differences_of_all_results(spark):
    names = ("units", "person", "charges", "damages")
    new = CrashTables(*fixture_tables(spark))
    old = CrashTables(**{n: getattr(new, n).where("CRASH_ID != 1") for n in names})

    def entries(tables):
        found = {}
        for name, (build, _) in report_plans(tables).items():
            for row in build().collect():
                *labels, value = (*row, None) if name == "Analysis_7" else row
                found[name, *map(str, labels), *[None] * (2 - len(labels))] = value
        return found

    before, after = entries(old), entries(new)
    want = []
    for key in before.keys() | after.keys():
        change = "new" if key not in before else "gone" if key not in after else "changed"
        if change != "changed" or before[key] != after[key]:
            want.append((*key, change, before.get(key), after.get(key)))
    assert {w[3] for w in want} == {"new", "gone", "changed"}
    assert as_bag(report_changes(old, new).collect()) == as_bag(want)
    assert report_changes(new, new).collect() == []


def test_report_entries_read_few_unit_columns(spark):
    names = {"units": "units", "person": "primary_person", "charges": "charges", "damages": "damages"}
    tables = {field: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for field, name in names.items()}
    assert "ExistingRDD" not in final_plan(report_entries(CrashTables(**tables)))


def changes(values):
    """What is replaced in one column, by counting spellings."""
    upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    spellings = defaultdict(Counter)
    for v, n in Counter(values).items():
        if v is not None:
            spellings[re.sub("[ \t\r\n]+", " ", v.translate(upper)).strip(" ")][v] = n
    return [
        (v, used, n)
        for found in spellings.values() for used in [min(found, key=lambda v: (-found[v], v))]
        for v, n in found.items() if v != used
    ]


@pytest.mark.parametrize("most", [16 << 20, 0])
def test_one_spelling_per_label(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(label_spellings, "BROADCAST_BYTES", most)
    odd = [("A B", "x", "x"), ("A  B", " X ", " X "), ("A  B", None, "é"), ("a\tb ", "x\n", "É"), ("", " ", "x"), ("ß", "SS", "x"), (None, "ss", "x")]
    tables = {
        "small": spark.createDataFrame(odd, "VEH_MAKE_ID string, CHARGE string, VIN string").selectExpr("*", "7L CRASH_ID"),
        "units": spark.read.parquet(f"{data_dir('odd')}/units.parquet"),
    }
    want = [
        (name, column, *change) for name, table in tables.items() for column in label_spellings.label_columns(table)
        for change in changes([r[0] for r in table.select(column).collect()])
    ]
    assert as_bag(label_spellings.unify_label_spellings(tables, str(tmp_path)).collect()) == as_bag(want)

    corrected = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in tables}
    assert [r[:3] for r in as_bag(corrected["small"].collect())] == as_bag(
        [("A  B", " X ", "x"), ("A  B", " X ", " X "), ("A  B", None, "é"), ("A  B", " X ", "É"), ("", " ", "x"), ("ß", "SS", "x"), (None, "SS", "x")]
    )
    for name, table in tables.items():
        others = [c for c in table.columns if c not in label_spellings.label_columns(table)]
        assert corrected[name].columns == table.columns
        assert corrected[name].select(others).exceptAll(table.select(others)).count() == 0
        assert corrected[name].count() == table.count()
    assert label_spellings.unify_label_spellings(corrected, str(tmp_path / "again")).collect() == []


def test_percentiles_stay_within_one_point_of_rank(spark, tmp_path):
    rng = np.random.default_rng(7)
    results = {"KILLED": rng.gamma(2, 0.05, 30_000).round(3), None: rng.random(2000), "one": np.array([0.1])}
    rows = [(label, float(x)) for label, values in results.items() for x in values]
    rows += [("KILLED", None), ("KILLED", math.nan), ("none", None)]
    person = spark.createDataFrame(rows, "PRSN_INJRY_SEV_ID string, PRSN_BAC_TEST_RSLT double")
    source, sink, checkpoint = (str(tmp_path / n) for n in ("in", "out", "progress"))
    # Files arrive in order of their results, and one run finds nothing new.
    for wave in (0, 1, 2, None):
        if wave is not None:
            person.where(f"cast(coalesce(PRSN_BAC_TEST_RSLT, 0) >= 0.05 as int) + cast(coalesce(PRSN_BAC_TEST_RSLT, 0) >= 0.2 as int) = {wave}") \
                .write.mode("append").parquet(source)
        found = alcohol_test_percentiles(spark, source, sink, checkpoint).collect()
    assert {r.PRSN_INJRY_SEV_ID: r.tests for r in found} == {label: len(values) for label, values in results.items()}
    for row in found:
        values = results[row.PRSN_INJRY_SEV_ID]
        for q in (50, 90, 99):
            estimate = row[f"p{q}"]
            assert (values < estimate).mean() * 100 <= q + 1 and (values <= estimate).mean() * 100 >= q - 1


def test_extracts_with_line_breaks_inside_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ZIP,NOTE\n07030,"say ""hi"""\n1,\n')
    (tmp_path / "b.csv").write_text('ZIP,NOTE\n07030,"two\nlines, 2"\n1,\n')
    paths = {n: str(tmp_path / f"{n}.csv") for n in "ab"}
    assert [fields_span_lines(spark, p) for p in paths.values()] == [False, True]
    found = as_bag(infer_extract_types(spark, paths).collect())
    assert found == [("a", "NOTE", "string", 0), ("a", "ZIP", "int", 1), ("b", "NOTE", "string", 0), ("b", "ZIP", "int", 1)]
