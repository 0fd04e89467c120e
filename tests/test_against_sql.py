"""Every query with a plain-SQL statement returns the same rows as DuckDB running that SQL.

Runs at two sample scales and on the small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import analyses_sql as a
from crashlens.plans import breakdowns_sql as b
from crashlens.plans import insights_sql as i
from crashlens.plans import quality_sql as q
from crashlens.plans import risk_sql as r
from crashlens.plans import variants_sql as v
from tests.conftest import as_bag, data_dir, duck_for

CASES = [
    (jobs.male_fatality_crashes, a.MALE_FATALITY_CRASHES_SQL),
    (jobs.two_wheeler_count, a.TWO_WHEELER_COUNT_SQL),
    (jobs.airbag_fatality_makes, a.AIRBAG_FATALITY_MAKES_SQL),
    (jobs.licensed_hit_and_run, a.LICENSED_HIT_AND_RUN_SQL),
    (jobs.non_female_by_state, a.NON_FEMALE_BY_STATE_SQL),
    (jobs.casualty_rank_band, a.CASUALTY_RANK_BAND_SQL),
    (jobs.top_ethnicity_by_body_style, a.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (jobs.alcohol_zip_codes, a.ALCOHOL_ZIP_CODES_SQL),
    (jobs.insured_severe_damage, a.INSURED_SEVERE_DAMAGE_SQL),
    (jobs.speeding_makes, a.SPEEDING_MAKES_SQL),
    (jobs.top_plate_states, a.TOP_PLATE_STATES_SQL),
    (jobs.top_vehicle_colors, a.TOP_VEHICLE_COLORS_SQL),
    (jobs.male_fatality_crash_count, v.MALE_FATALITY_CRASH_COUNT_SQL),
    (jobs.airbag_fatality_car_makes, v.AIRBAG_FATALITY_CAR_MAKES_SQL),
    (jobs.top_state_without_females, v.TOP_STATE_WITHOUT_FEMALES_SQL),
    (jobs.alcohol_zip_car_crashes, v.ALCOHOL_ZIP_CAR_CRASHES_SQL),
    (jobs.severe_damage_no_property, v.SEVERE_DAMAGE_NO_PROPERTY_SQL),
    (jobs.speeding_makes_offence_states, a.SPEEDING_MAKES_OFFENCE_STATES_SQL),
    (jobs.offence_state_ranking, v.OFFENCE_STATE_RANKING_SQL),
    (jobs.casualties_by_make, b.CASUALTIES_BY_MAKE_SQL),
    (jobs.ethnicity_counts_by_body_style, b.ETHNICITY_COUNTS_BY_BODY_STYLE_SQL),
    (jobs.alcohol_zip_counts, b.ALCOHOL_ZIP_COUNTS_SQL),
    (jobs.crash_unit_summary, b.CRASH_UNIT_SUMMARY_SQL),
    (jobs.hit_and_run_by_licence_type, b.HIT_AND_RUN_BY_LICENCE_TYPE_SQL),
    (jobs.killed_drivers_by_airbag_status, b.KILLED_DRIVERS_BY_AIRBAG_STATUS_SQL),
    (jobs.injury_totals_by_body_style, b.INJURY_TOTALS_BY_BODY_STYLE_SQL),
    (jobs.charge_label_counts, b.CHARGE_LABEL_COUNTS_SQL),
    (jobs.damaged_property_crashes, b.DAMAGED_PROPERTY_CRASHES_SQL),
    (jobs.licence_endorsement_counts, b.LICENCE_ENDORSEMENT_COUNTS_SQL),
    (jobs.licence_restriction_counts, b.LICENCE_RESTRICTION_COUNTS_SQL),
    (jobs.fatalities_by_death_month, i.FATALITIES_BY_DEATH_MONTH_SQL),
    (jobs.helmet_use_of_killed_motorcyclists, i.HELMET_USE_OF_KILLED_MOTORCYCLISTS_SQL),
    (jobs.unlicensed_driver_charges, i.UNLICENSED_DRIVER_CHARGES_SQL),
    (jobs.contributing_factor_counts, i.CONTRIBUTING_FACTOR_COUNTS_SQL),
    (jobs.endorsement_speeding_charges, i.ENDORSEMENT_SPEEDING_CHARGES_SQL),
    (jobs.speeding_repeaters, i.SPEEDING_REPEATERS_SQL),
    (jobs.killed_per_thousand_units_by_plate_state, i.KILLED_PER_THOUSAND_UNITS_BY_PLATE_STATE_SQL),
    (jobs.casualty_tables, r.CASUALTY_TABLES_SQL),
    (jobs.contributing_factor_pairs, r.CONTRIBUTING_FACTOR_PAIRS_SQL),
    (jobs.distinct_units, q.DISTINCT_UNITS_SQL),
    (jobs.distinct_damages, q.DISTINCT_DAMAGES_SQL),
    (jobs.orphan_unit_keys, q.ORPHAN_UNIT_KEYS_SQL),
    (jobs.conflicting_unit_copies, q.CONFLICTING_UNIT_COPIES_SQL),
    (jobs.units_column_profile, q.UNITS_COLUMN_PROFILE_SQL),
    (jobs.plate_state_codes, q.PLATE_STATE_CODES_SQL),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {s: duck_for(data_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, ducks, scale, job, sql):
    got = job(spark, data_dir(scale))
    want = ducks[scale].execute(sql)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    assert as_bag(got.collect()) == as_bag(want_rows)
