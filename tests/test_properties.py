"""Operators against brute force on random small tables with NULLs, repeats and hot keys."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators import distinct_rows, joined_count_per_group, keyed_counts, top_k
from tests.conftest import as_bag

KEYS = st.integers(min_value=1, max_value=4)
LABELS = st.sampled_from(["A", "B", "b", "A ", None])
UNIT_ROWS = st.lists(st.tuples(KEYS, KEYS, LABELS), min_size=0, max_size=25)
PERSON_ROWS = st.lists(st.tuples(KEYS, KEYS, LABELS), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(units=UNIT_ROWS, persons=PERSON_ROWS)
def test_joined_counts_equal_brute_force_join(spark, units, persons):
    u = spark.createDataFrame(units, "CRASH_ID bigint, UNIT_NBR int, MAKE string")
    p = spark.createDataFrame(persons, "CRASH_ID bigint, UNIT_NBR int, ZIP string")
    got = joined_count_per_group(
        [keyed_counts(u, "_nu", by=["MAKE"]), keyed_counts(p, "_np", by=["ZIP"])],
        ["_nu", "_np"],
        ["MAKE", "ZIP"],
        "n",
    )
    want = Counter((m, z) for c1, n1, m in units for c2, n2, z in persons if (c1, n1) == (c2, n2))
    assert as_bag(got.collect()) == as_bag([(m, z, n) for (m, z), n in want.items()])


@SETTINGS
@given(rows=UNIT_ROWS)
def test_distinct_rows_laws(spark, rows):
    df = spark.createDataFrame(rows, "CRASH_ID bigint, UNIT_NBR int, MAKE string")
    once = as_bag(distinct_rows(df).collect())
    assert once == as_bag(set(rows))
    assert as_bag(distinct_rows(distinct_rows(df)).collect()) == once
    assert as_bag(distinct_rows(df.union(df)).collect()) == once


@SETTINGS
@given(rows=st.lists(st.tuples(LABELS, st.integers(min_value=0, max_value=5)), min_size=0, max_size=20))
def test_top_k_equals_sorted_prefix(spark, rows):
    df = spark.createDataFrame(rows, "k string, m int")

    def key(r):
        return (-r[1], r[0] is None, r[0] or "")

    assert [tuple(r) for r in top_k(df, "m", ["k"], 3).collect()] == sorted(rows, key=key)[:3]


def _numeric_by_rule(code):
    """The rule in plain Python: trimmed, optional sign, digits with optional fraction, whole part in int32."""
    if code is None:
        return None
    import re

    t = code.strip()
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not (m.group(2) or (m.group(3) and len(m.group(3)) > 1)):
        return False
    whole = int(m.group(2) or "0")
    return whole <= (2147483648 if m.group(1) == "-" else 2147483647)


CODES = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. eTX", max_size=8),
    st.sampled_from(["2147483647", "2147483648", "-2147483648", "-2147483649", "00000000002147483647", "1e2"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=st.lists(CODES, min_size=1, max_size=30))
def test_numeric_code_rule(spark, codes):
    import duckdb

    from crashlens.functions.predicates import is_numeric_code, numeric_code_sql

    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, c string")
    got = {r.i: r.n for r in df.select("i", is_numeric_code("c").alias("n")).collect()}
    want = {i: _numeric_by_rule(c) for i, c in enumerate(codes)}
    assert got == want
    con = duckdb.connect()
    con.register("codes", df.toPandas())
    sql = dict(con.execute(f"SELECT i, {numeric_code_sql('c')} FROM codes").fetchall())
    assert {i: (None if v is None else bool(v)) for i, v in sql.items()} == want
