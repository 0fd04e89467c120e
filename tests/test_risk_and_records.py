"""Casualty tables, factor pairs, odds of being killed and unit records on small made-up tables."""

from __future__ import annotations

import math

import pytest

from crashlens.plans import risk
from crashlens.plans.case_records import unit_case_records
from tests.conftest import as_bag

KEY = "CRASH_ID bigint, UNIT_NBR int, "


def test_casualty_tables_have_all_subtotals(spark):
    # The first unit is sent twice; the second has no body style, which is a label of its own.
    units = spark.createDataFrame([(1, 1, "VAN"), (1, 1, "VAN"), (2, 1, None)], KEY + "VEH_BODY_STYL_ID string")
    person = spark.createDataFrame(
        [(1, 1, "DRIVER", "MALE", "KILLED"), (1, 1, "DRIVER", "MALE", None), (2, 1, "DRIVER", "MALE", "killed"),
         (9, 9, "DRIVER", "MALE", "KILLED")],
        KEY + "PRSN_TYPE_ID string, PRSN_GNDR_ID string, PRSN_INJRY_SEV_ID string",
    )
    found = {tuple(r)[:6]: tuple(r)[6:] for r in risk.casualty_tables(units, person).collect()}
    assert len(found) == 12
    assert found["VAN", "DRIVER", "MALE", False, False, False] == (2, 1, 1)
    assert found[None, "DRIVER", "MALE", False, False, False] == (1, 0, 1)
    assert found[None, "DRIVER", "MALE", True, False, False] == (3, 1, 2)
    assert found[None, None, None, True, True, True] == (3, 1, 2)
    assert risk.casualty_tables(units.limit(0), person).collect() == []


def test_contributing_factor_pairs(spark):
    factors = "CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string"
    rows = [(1, 1, "ICE", "NA", None), (1, 2, "SPEED", "ICE", None), (2, 1, "ICE", None, "SPEED"), (3, 1, "ICE", None, None),
            (4, 1, None, "NA", None), (5, 1, "FOG", "speed", None)]
    units = spark.createDataFrame(rows, KEY + factors)
    # Five crashes; ICE in three, SPEED in two, both in two. Case matters.
    want = [("FOG", "speed", 1, 5.0), ("ICE", "SPEED", 2, pytest.approx(5 * 2 / (3 * 2)))]
    assert as_bag(risk.contributing_factor_pairs(units).collect()) == want
    assert as_bag(risk.contributing_factor_pairs(units.union(units)).collect()) == want


def test_odds_ratios_lie_at_the_optimum(spark):
    people = []
    for i in range(600):
        belt, thrown = ("BELT", "NONE", None)[i % 3], ("YES", "NO")[i % 7 > 0]
        killed = i % 11 < (1 if belt == "BELT" else 4) + (5 if thrown == "YES" else 0)
        people.append((belt, thrown, "KILLED" if killed else "NOT INJURED"))
    people += [("BELT", "NO", "UNKNOWN"), ("BELT", "NO", None)]
    person = spark.createDataFrame(people, "PRSN_REST_ID string, PRSN_EJCT_ID string, PRSN_INJRY_SEV_ID string")
    found = risk.fatality_odds_ratios(person, ("PRSN_REST_ID", "PRSN_EJCT_ID")).collect()
    weight = {(r.factor, r.label): math.log(r.odds_ratio) for r in found}
    assert {(r.label, r.person_rows) for r in found if r.factor == "PRSN_REST_ID"} == {("BELT", 200), ("NONE", 200), (None, 200)}

    def chances(intercept):
        return [1 / (1 + math.exp(-intercept - weight["PRSN_REST_ID", b] - weight["PRSN_EJCT_ID", t])) for b, t, _ in people[:600]]

    # At the optimum the expected deaths equal the deaths, and each weight equals its label's unexplained deaths.
    deaths = sum(s == "KILLED" for _, _, s in people)
    low, high = -20.0, 20.0
    while high - low > 1e-10:
        middle = (low + high) / 2
        low, high = (middle, high) if sum(chances(middle)) < deaths else (low, middle)
    expected = chances(low)
    for (factor, label), value in weight.items():
        place = 0 if factor == "PRSN_REST_ID" else 1
        unexplained = sum((p[2] == "KILLED") - e for p, e in zip(people, expected) if p[place] == label)
        assert value == pytest.approx(unexplained, abs=1e-3)


def test_odds_ratios_need_both_outcomes(spark):
    person = spark.createDataFrame([("BELT", "KILLED")], "PRSN_REST_ID string, PRSN_INJRY_SEV_ID string")
    assert risk.fatality_odds_ratios(person, ("PRSN_REST_ID",)).collect() == []
    assert risk.fatality_odds_ratios(person.limit(0), ("PRSN_REST_ID",)).collect() == []


def test_unit_case_records(spark):
    tables = {
        "vehicles": spark.createDataFrame(
            [(1, 1, "V1", "B", 2010), (1, 1, "V1", "B", 2010), (1, 1, "V1", "B", None)],
            KEY + "VIN string, VEH_MAKE_ID string, VEH_MOD_YEAR int",
        ).selectExpr("*", "'M' AS VEH_MOD_ID", "'VAN' AS VEH_BODY_STYL_ID", "'RED' AS VEH_COLOR_ID"),
        "persons": spark.createDataFrame([(1, 1, 2, 30), (1, 1, 1, None)], KEY + "PRSN_NBR int, PRSN_AGE int").selectExpr(
            "*", "'DRIVER' AS PRSN_TYPE_ID", "'MALE' AS PRSN_GNDR_ID", "'KILLED' AS PRSN_INJRY_SEV_ID", "'NA' AS DRVR_LIC_TYPE_ID"
        ),
        "charges": spark.createDataFrame(
            [(2, 1, 1, "a", None), (2, 1, 1, "B", "7"), (2, 1, 1, None, "7")], KEY + "PRSN_NBR int, CHARGE string, CITATION_NBR string"
        ),
        "endorsements": spark.createDataFrame([], KEY + "PRSN_NBR int, DRVR_LIC_ENDORS_ID string"),
        "restrictions": spark.createDataFrame([(1, 1, 1, "GLASSES")] * 2, KEY + "PRSN_NBR int, DRVR_LIC_RESTRIC_ID string"),
    }
    first, second = sorted(unit_case_records(tables).collect())
    assert [v.VEH_MOD_YEAR for v in first.vehicles] == [None, 2010]
    assert [(p.PRSN_NBR, p.PRSN_AGE) for p in first.persons] == [(1, None), (2, 30)]
    assert (first.charges, first.endorsements, first.restrictions) == ([], [], [(1, "GLASSES")])
    assert (second.CRASH_ID, second.vehicles, second.charges) == (2, [], [(1, None, "7"), (1, "B", "7"), (1, "a", None)])
