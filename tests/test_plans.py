"""Physical-plan properties: no Python, no Cartesian products, pushed filters, shared work."""

from __future__ import annotations

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest

from crashlens import jobs
from tests.conftest import data_dir

JOBS = [
    f for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == "crashlens.jobs" and n != "validate_input_columns"
]


def final_plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("+- == Initial Plan ==")[0]


def wide_shuffles(plan: str) -> int:
    """Shuffles keyed by whole unit rows: all-column deduplications."""
    return len(re.findall(r"Exchange hashpartitioning\(_row#", plan))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, job):
    plan = final_plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize(
    "job",
    [jobs.speeding_makes, jobs.speeding_makes_offence_states, jobs.airbag_fatality_makes,
     jobs.top_ethnicity_by_body_style, jobs.crash_unit_summary, jobs.alcohol_zip_codes],
    ids=lambda j: j.__name__,
)
def test_one_deduplication_per_query(spark, job):
    assert wide_shuffles(final_plan(job(spark, data_dir("sf0.001")))) == 1


def test_top_lists_use_take_ordered(spark):
    for job in (jobs.airbag_fatality_makes, jobs.alcohol_zip_codes, jobs.top_plate_states):
        assert "TakeOrderedAndProject" in final_plan(job(spark, data_dir("sf0.001")))


def test_filters_reach_the_scan(spark):
    plan = final_plan(jobs.male_fatality_crashes(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(PRSN_GNDR_ID,MALE\)", plan)
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_INJRY_SEV_ID:string,PRSN_GNDR_ID:string>" in plan or \
        "ReadSchema: struct<CRASH_ID:bigint,PRSN_GNDR_ID:string,PRSN_INJRY_SEV_ID:string>" in plan


def test_unit_key_joins_are_pre_aggregated(spark):
    # The joined side of a counting join is grouped per key before the join.
    plan = final_plan(jobs.licensed_hit_and_run(spark, data_dir("sf0.001")))
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.distinct_units,
        jobs.casualty_tables,
        jobs.top_vehicle_colors,
        jobs.injury_totals_by_body_style,
        jobs.plate_state_codes,
        jobs.killed_per_thousand_units_by_plate_state,
        jobs.ejection_deaths_by_body_style,
        jobs.casualty_rank_band,
        jobs.contributing_factor_counts,
        jobs.top_plate_states,
    ],
    ids=lambda j: j.__name__,
)
def test_rows_without_copies_are_not_shuffled_whole(spark, job):
    plan = final_plan(job(spark, data_dir("sf0.001")))
    assert wide_shuffles(plan) == 1
    assert "getbit(" in plan.split("Exchange hashpartitioning(_row#")[1]


def test_copies_are_looked_for_by_unit_key(spark):
    # Rows are counted by their key before any other column is read.
    assert "ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:" in final_plan(jobs.top_plate_states(spark, data_dir("sf0.001")))


def test_only_counted_units_are_searched_for_copies(spark):
    filters = re.findall(r"PushedFilters: \[[^\]]*", final_plan(jobs.two_wheeler_count(spark, data_dir("sf0.001"))))
    assert filters and all("VEH_BODY_STYL_ID" in f for f in filters)


def test_casualty_totals_do_not_repeat_every_crash(spark):
    assert "Expand" not in final_plan(jobs.casualty_tables(spark, data_dir("sf0.001")))


def test_orphans_need_no_join(spark):
    assert "Join" not in final_plan(jobs.orphan_unit_keys(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", [jobs.killed_drivers_by_airbag_status, jobs.airbag_fatality_makes], ids=lambda j: j.__name__)
def test_whole_unit_rows_are_not_joined_with_persons(spark, job):
    assert "LeftSemi" not in final_plan(job(spark, data_dir("sf0.001")))
