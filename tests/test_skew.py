"""Hot keys: one unit row copied into a third of the table, one crash holding thousands of units.

The tables are made up for the test. Results must be whole and equal to plain SQL over the
same rows.
"""

from __future__ import annotations

import duckdb
import pytest

from crashlens.plans import analyses as a
from crashlens.plans import analyses_sql as sql
from crashlens.plans import breakdowns as b
from crashlens.plans import breakdowns_sql as bsql
from tests.conftest import as_bag
from tests.fixture_tables import CHARGES_SCHEMA, DAMAGES_SCHEMA, PERSON_SCHEMA, UNITS_SCHEMA

PLI = "PROOF OF LIABILITY INSURANCE"
HOT_CRASH = 9999999


def _unit(crash, unit, make, style="PASSENGER CAR, 4-DOOR", state="TX", colour="RED"):
    return (crash, unit, style, make, colour, state, "Y", 1, 0, "ALCOHOL", "NA", "DAMAGED 5", "NA", PLI, "x")


def _person(crash, unit, sev="KILLED", gender="MALE"):
    return (crash, unit, 1, "DRIVER", gender, sev, "NOT DEPLOYED", "WHITE", "DRIVER LICENSE", "Texas", "76010")


@pytest.fixture(scope="module")
def skewed(spark):
    makes = ["FORD", "KIA", "JEEP", "AUDI"]
    units = [_unit(HOT_CRASH, 1, "FORD")] * 6000                      # one row, a third of the table
    units += [_unit(HOT_CRASH, n, makes[n % 4]) for n in range(2, 3002)]  # a hot crash
    units += [_unit(1000 + n, 1, makes[n % 3], state=["TX", "OK", "98"][n % 3]) for n in range(9000)]
    person = [_person(HOT_CRASH, 1)] * 3000 + [_person(HOT_CRASH, n) for n in range(2, 3002, 2)]
    person += [_person(1000 + n, 1, sev="KILLED" if n % 5 == 0 else "NOT INJURED") for n in range(9000)]
    charges = [(HOT_CRASH, 1, 1, "SPEEDING")] * 2000 + [(1000 + n, 1, 1, "SPEEDING") for n in range(0, 9000, 7)]
    damages = [(HOT_CRASH, "NONE")] * 500 + [(1000 + n, "NONE") for n in range(0, 9000, 11)]
    frames = (
        spark.createDataFrame(units, UNITS_SCHEMA).repartition(8),
        spark.createDataFrame(person, PERSON_SCHEMA).repartition(8),
        spark.createDataFrame(charges, CHARGES_SCHEMA).repartition(8),
        spark.createDataFrame(damages, DAMAGES_SCHEMA).repartition(8),
    )
    con = duckdb.connect()
    for name, df in zip(("units", "primary_person", "charges", "damages"), frames):
        con.register(name, df.toPandas())
    return frames, con


@pytest.mark.parametrize(
    "run,statement",
    [
        (lambda u, p, c, d: a.male_fatality_crashes(p), sql.MALE_FATALITY_CRASHES_SQL),
        (lambda u, p, c, d: a.two_wheeler_count(u), sql.TWO_WHEELER_COUNT_SQL),
        (lambda u, p, c, d: a.airbag_fatality_makes(u, p), sql.AIRBAG_FATALITY_MAKES_SQL),
        (lambda u, p, c, d: a.licensed_hit_and_run(u, p), sql.LICENSED_HIT_AND_RUN_SQL),
        (lambda u, p, c, d: a.alcohol_zip_codes(u, p), sql.ALCOHOL_ZIP_CODES_SQL),
        (lambda u, p, c, d: a.insured_severe_damage(u, d), sql.INSURED_SEVERE_DAMAGE_SQL),
        (lambda u, p, c, d: a.speeding_makes(u, p, c), sql.SPEEDING_MAKES_SQL),
        (lambda u, p, c, d: b.crash_unit_summary(u, p), bsql.CRASH_UNIT_SUMMARY_SQL),
        (lambda u, p, c, d: b.casualties_by_make(u), bsql.CASUALTIES_BY_MAKE_SQL),
    ],
)
def test_hot_keys_give_whole_results(skewed, run, statement):
    (u, p, c, d), con = skewed
    got = run(u, p, c, d)
    want = con.execute(statement)
    assert got.columns == [x[0] for x in want.description]
    assert as_bag(got.collect()) == as_bag(want.fetchall())
