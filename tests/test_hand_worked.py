"""The analyses on a small hand-built input whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as a
from crashlens.plans import breakdowns as b
from crashlens.plans import variants as v
from tests.conftest import as_bag
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return as_bag(df.collect())


def test_male_fatality_crashes(t):
    # Crash 2 has exactly two killed males and stays out.
    assert rows(a.male_fatality_crashes(t[1])) == [(1, 3)]


def test_two_wheeler_count(t):
    # Exact copies collapse; rows differing only in an unread column do not.
    assert rows(a.two_wheeler_count(t[0])) == [(4,)]


def test_airbag_fatality_makes(t):
    # Exact DRIVER only; make NA dropped; a pickup counts.
    assert a.airbag_fatality_makes(t[0], t[1]).collect() == [("FORD", 2), ("DODGE", 1)]


def test_licensed_hit_and_run(t):
    # The unlicensed driver and the unit with no person are dropped.
    assert rows(a.licensed_hit_and_run(t[0], t[1])) == [(3,)]


def test_non_female_by_state(t):
    # NULL gender is dropped; UNKNOWN is kept.
    assert a.non_female_by_state(t[1]).collect() == [("Texas", 3), ("Ohio", 2)]


def test_casualty_rank_band(t):
    # A NULL injury count discards AUDI's deaths; ties are broken by make.
    assert a.casualty_rank_band(t[0]).collect() == [("HONDA", 3), ("KIA", 3), ("JEEP", 1)]


def test_top_ethnicity_by_body_style(t):
    # Ties are kept and the two-space sentinel is dropped.
    assert rows(a.top_ethnicity_by_body_style(t[0], t[1])) == [
        ("PASSENGER CAR, 4-DOOR", "WHITE"),
        ("PICKUP", "BLACK"),
        ("PICKUP", "WHITE"),
        ("POLICE MOTORCYCLE", "WHITE"),
        ("SPORT UTILITY VEHICLE", "BLACK"),
    ]


def test_alcohol_zip_codes(t):
    # Leading zero kept, lower-case factor ignored, NULL factor and NULL ZIP handled.
    assert a.alcohol_zip_codes(t[0], t[1]).collect() == [("07030", 2), ("76010", 1)]


def test_insured_severe_damage(t):
    # Crash 1 counts once, crash 4 is a car, crash 5 has no damage row.
    assert rows(a.insured_severe_damage(t[0], t[3])) == [(2,)]


def test_speeding_makes(t):
    # Repeated charges count; state NA kept and 98 dropped; a NULL make shows 0.
    assert a.speeding_makes(t[0], t[1], t[2]).collect() == [("FORD", 3), ("NA", 1), (None, 0)]


def test_variants(t):
    units, person, charges, damages = t
    assert rows(v.male_fatality_crash_count(person)) == [(1,)]
    assert rows(v.airbag_fatality_car_makes(units, person)) == [("FORD", 2)]
    assert rows(v.top_state_without_females(person)) == [("Texas", 2)]
    assert rows(v.alcohol_zip_car_crashes(units, person)) == [("07030", 1)]
    assert rows(v.severe_damage_no_property(units, damages)) == [(3,)]
    assert v.speeding_makes_offence_states(units, person, charges).collect() == [("FORD", 3), ("NA", 1), (None, 0)]


def test_breakdowns_agree_with_top_lists(t):
    units, person, _, _ = t
    killed = b.killed_drivers_by_airbag_status(units, person).filter(
        (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & (F.col("VEH_MAKE_ID") != "NA")
    )
    assert rows(killed.select("VEH_MAKE_ID", "killed_drivers")) == rows(a.airbag_fatality_makes(units, person))
    hit = b.hit_and_run_by_licence_type(units, person).filter(
        F.col("DRVR_LIC_TYPE_ID").isin("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
    )
    assert hit.agg(F.sum("hit_and_run_rows")).first()[0] == 3
    ranked = b.ethnicity_counts_by_body_style(units, person).filter("style_rank = 1")
    assert rows(ranked.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")) == rows(
        a.top_ethnicity_by_body_style(units, person)
    )


def test_empty_inputs(t):
    units, person, charges, damages = (df.limit(0) for df in t)
    assert rows(a.two_wheeler_count(units)) == [(0,)]
    assert rows(a.licensed_hit_and_run(units, person)) == [(0,)]
    assert rows(a.insured_severe_damage(units, damages)) == [(0,)]
    assert rows(a.male_fatality_crashes(person)) == []
    assert rows(a.speeding_makes(units, person, charges)) == []
    assert rows(a.casualty_rank_band(units)) == []
    assert rows(v.top_state_without_females(person)) == []


def test_copies_laws(t):
    units, person, charges, damages = t
    # Doubling units or damages changes nothing; doubling charges doubles the speeding counts.
    assert rows(a.two_wheeler_count(units.union(units))) == [(4,)]
    assert rows(a.insured_severe_damage(units, damages.union(damages))) == [(2,)]
    doubled = a.speeding_makes(units.union(units), person, charges.union(charges)).collect()
    assert doubled == [("FORD", 6), ("NA", 2), (None, 0)]
