"""Operators against brute-force versions computed in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_numeric_code
from crashlens.operators import (
    distinct_rows,
    positions,
    positions_within,
    rank_band,
    rows_at_group_max,
    split_repeated,
    versions_per_key,
)
from crashlens.plans.approximate import row_fingerprint
from tests.conftest import as_bag


@pytest.mark.parametrize(
    "code,expected",
    [
        ("98", True), ("00", True), ("1.5", True), (" 7", True), ("-3", True), ("+4", True), (".5", True),
        ("7.", True), ("2147483647", True), ("-2147483648", True), ("2147483648", False),
        ("-2147483649", False), ("0000000000002147483647", True), ("2147483647.99", True),
        ("TX", False), ("UN", False), ("1e2", False), ("", False), ("-", False), ("1.2.3", False),
        ("Texas", False), ("tx", False), (None, None),
    ],
)
def test_numeric_codes(spark, code, expected):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(is_numeric_code("c")).first()[0] == expected


def _brute_positions(values):
    non_null = [x for x in values if x is not None]
    out = []
    for x in values:
        if x is None:
            out.append(1 + len(non_null))
        else:
            out.append(1 + sum(1 for y in non_null if y > x))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_positions_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Many ties, a hot value, NULLs and negative numbers.
    values = [rnd.choice([None, 0, 0, 0, 1, 2, 5, -3, rnd.randint(0, 50)]) for _ in range(400)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(values)], "id int, m bigint")
    got = dict((r.id, r.position) for r in positions(df, "m", "position", buckets=8).collect())
    want = dict(enumerate(_brute_positions(values)))
    assert got == want


def test_positions_within_groups(spark):
    data = [("a", 5), ("a", 5), ("a", 3), ("b", 1), ("b", None), ("b", 7)]
    df = spark.createDataFrame(data, "g string, m int")
    got = as_bag(positions_within(df, ["g"], "m", "r").collect())
    assert got == as_bag([("a", 5, 1), ("a", 5, 1), ("a", 3, 3), ("b", 1, 2), ("b", None, 3), ("b", 7, 1)])


def test_rank_band_and_group_max(spark):
    df = spark.createDataFrame([("x", 9), ("y", 7), ("z", 7), ("w", None), ("v", 1)], "k string, m int")
    assert rank_band(df, "m", ["k"], 2, 4).collect() == [("y", 7), ("z", 7), ("v", 1)]
    g = spark.createDataFrame([("s", "a", 2), ("s", "b", 2), ("s", "c", 1), ("t", "a", 1)], "s string, e string, n int")
    assert as_bag(rows_at_group_max(g, ["s"], "n").collect()) == [("s", "a", 2), ("s", "b", 2), ("t", "a", 1)]


def test_versions_per_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 1, None), (2, 1, "x"), (2, 1, "x")], "k1 int, k2 int, v string"
    )
    got = as_bag(versions_per_key(df, ["k1", "k2"]).collect())
    assert got == [(1, 1, 2, 3), (2, 1, 1, 2)]


def test_fingerprint_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    fp = df.select(*row_fingerprint(df)).distinct()
    assert fp.count() == 2
    assert df.select(F.struct(*row_fingerprint(df))).distinct().count() == 2


def test_only_possible_copies_are_compared_whole(spark):
    # The same text beside a NULL on either side: different rows, though their hashes agree.
    rows = [(n, f"text {n}", None) for n in range(3000)] + [(7, None, "text 7"), (None, None, None)]
    copies = [rows[7], rows[8], rows[8], rows[-1]]
    df = spark.createDataFrame(rows + copies, "a int, b string, c string").repartition(4)
    repeated, single = split_repeated(df, df.columns)
    assert 8 <= repeated.count() < 20
    assert as_bag(repeated.union(single).collect()) == as_bag(rows + copies)
    assert as_bag(distinct_rows(df).collect()) == as_bag(rows)
    # Different rows that share their keys are all kept, whichever columns are named as keys.
    for keys in (["a"], ["b"], ["c"]):
        assert as_bag(distinct_rows(df, keys).collect()) == as_bag(rows)
