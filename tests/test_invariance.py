"""Results do not depend on ANSI mode or on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from crashlens import jobs
from tests.conftest import as_bag, data_dir

JOBS = [jobs.speeding_makes, jobs.top_plate_states, jobs.casualty_rank_band, jobs.top_ethnicity_by_body_style,
        jobs.casualties_by_make, jobs.plate_state_codes, jobs.crash_unit_summary]


@pytest.mark.parametrize("setting", [("spark.sql.ansi.enabled", "false"), ("spark.sql.shuffle.partitions", "3"),
                                     ("spark.sql.adaptive.enabled", "false")])
def test_same_results_under_settings(spark, setting):
    key, value = setting
    folder = data_dir("odd")
    base = {j.__name__: as_bag(j(spark, folder).collect()) for j in JOBS}
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        other = {j.__name__: as_bag(j(spark, folder).collect()) for j in JOBS}
    finally:
        spark.conf.set(key, old)
    assert other == base
