"""Streaming jobs end where the batch analyses would; estimates stay inside their bounds."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as a
from crashlens.plans import approximate as ap
from crashlens.plans import breakdowns as b
from crashlens.streaming import incremental as inc
from tests.conftest import as_bag, data_dir
from tests.test_plans import final_plan


def _tables(spark, scale):
    d = data_dir(scale)
    return {t: spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in ("units", "primary_person", "charges")}


def _land(df, folder, wave, waves=3):
    """Appends one wave of ``df``'s rows to ``folder`` as new files; the waves together are all of ``df``."""
    df.coalesce(1).randomSplit([1.0] * waves, seed=11)[wave].repartition(2).write.mode("append").parquet(folder)


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")


def test_distinct_and_two_wheelers_across_restarts(spark, root):
    units = _tables(spark, "odd")["units"]
    src = f"{root}/units"
    for wave in range(3):
        # Each wave is picked up by a fresh run that resumes from the checkpoint.
        _land(units, src, wave)
        distinct = inc.distinct_units_stream(spark, src, f"{root}/distinct", f"{root}/ck1")
        count = inc.two_wheeler_count_stream(spark, src, f"{root}/moto", f"{root}/ck2")
    assert distinct.count() == units.distinct().count()
    assert distinct.exceptAll(units.distinct()).count() == 0
    assert count.collect() == a.two_wheeler_count(units).collect()
    # Landing the same rows again as new files adds nothing.
    _land(units, src, 0)
    assert inc.distinct_units_stream(spark, src, f"{root}/distinct", f"{root}/ck1").count() == units.distinct().count()


def test_distinct_rows_after_a_stop_before_the_commit(spark, root):
    rows = [(1, 1, None), (1, 1, None), (1, 1, "a"), (None, 2, "b")]
    source, sink, checkpoint = f"{root}/units", f"{root}/distinct", f"{root}/ck"
    for _ in range(2):
        spark.createDataFrame(rows, "CRASH_ID bigint, UNIT_NBR int, VIN string").write.mode("append").parquet(source)
        inc.distinct_units_stream(spark, source, sink, checkpoint)
        rows = [*rows, (1, 1, "c")]
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    found = inc.distinct_units_stream(spark, source, sink, checkpoint)
    assert as_bag(found.collect()) == as_bag([(1, 1, None), (1, 1, "a"), (None, 2, "b"), (1, 1, "c")])


def test_only_rows_with_known_keys_are_compared_whole(spark):
    columns = "CRASH_ID bigint, UNIT_NBR int, VIN string"
    earlier = spark.createDataFrame([(1, 1, None), (2, 1, "a"), (None, 1, "a")], columns)
    batch = spark.createDataFrame(
        [(1, 1, None), (1, 1, "b"), (2, 1, "a"), (None, 1, "a"), (None, 1, None), (3, 1, "c"), (3, 1, "c"), (4, 1, "d")], columns
    )
    found = inc.unseen_rows(batch, earlier, ["CRASH_ID", "UNIT_NBR"])
    assert as_bag(found.collect()) == as_bag([(1, 1, "b"), (None, 1, None), (3, 1, "c"), (4, 1, "d")])
    # Rows with other keys are set aside before whole rows are joined.
    plan = final_plan(found)
    assert plan.index("NOT coalesce((getbit(") < plan.index("LeftAnti")


def test_person_streams_match_batch(spark, root):
    t = _tables(spark, "sf0.01")
    src = f"{root}/person"
    for wave in range(3):
        _land(t["primary_person"], src, wave)
        males = inc.male_fatality_crashes_stream(spark, src, f"{root}/males", f"{root}/ck1")
        states = inc.non_female_by_state_stream(spark, src, f"{root}/states", f"{root}/ck2")
        zips = inc.alcohol_zip_counts_stream(spark, src, t["units"], f"{root}/zips", f"{root}/ck3")
    assert as_bag(males.collect()) == as_bag(a.male_fatality_crashes(t["primary_person"]).collect())
    assert as_bag(states.collect()) == as_bag(a.non_female_by_state(t["primary_person"]).collect())
    assert as_bag(zips.collect()) == as_bag(b.alcohol_zip_counts(t["units"], t["primary_person"]).collect())


def test_speeding_stream_matches_batch(spark, root):
    t = _tables(spark, "odd")
    src = f"{root}/charges"
    for wave in range(3):
        _land(t["charges"], src, wave)
        top = inc.speeding_makes_stream(spark, src, t["primary_person"], t["units"], f"{root}/sink", f"{root}/ck")
    assert top.collect() == a.speeding_makes(t["units"], t["primary_person"], t["charges"]).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, scale):
    t = _tables(spark, scale)
    units, person = t["units"], t["primary_person"]

    def close(est, exact, tol):
        return abs(est - exact) <= tol * exact

    crashes = units.select("CRASH_ID").distinct().count()
    assert close(ap.approx_distinct_crashes(units).first()[0], crashes, 0.05)
    vins = units.filter(F.col("VIN").isNotNull()).select("VIN").distinct().count()
    assert close(ap.approx_distinct_vins(units).first()[0], vins, 0.05)
    exact = {r.DRVR_ZIP: r.alcohol_crashes for r in b.alcohol_zip_counts(units, person).collect()}
    est = {r.DRVR_ZIP: r.alcohol_crashes_estimate for r in ap.approx_alcohol_zip_crashes(units, person).collect()}
    assert set(est) == set(exact)
    assert all(close(est[z], exact[z], 0.05) for z in exact)
    top = ap.approx_top_plate_states(units).collect()
    truth = {r.VEH_LIC_STATE_ID: r.unit_count for r in a.top_plate_states(units, n=1000).collect()}
    cut = sorted(truth.values(), reverse=True)[min(24, len(truth) - 1)]
    shown = {r.VEH_LIC_STATE_ID: r.unit_count_estimate for r in top}
    assert len(shown) <= 25
    assert all(k in shown for k, c in truth.items() if c > 1.01 * cut)
    assert all(truth[k] >= 0.99 * cut and close(v, truth[k], 0.01) for k, v in shown.items())


def test_report_refresh_ends_where_batch_ends(spark, root):
    from crashlens.plans.report import batch_report
    from crashlens.sources.catalog import CrashTables
    from crashlens.streaming.report_stream import refresh_report

    d = data_dir("odd")
    names = ("units", "primary_person", "charges", "damages")
    full = {t: spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in names}
    sources = {t: f"{root}/incoming/{t}" for t in names}
    for wave in range(3):
        for t in names:
            _land(full[t], sources[t], wave)
        streamed = refresh_report(spark, sources, f"{root}/landed", f"{root}/ck", f"{root}/streamed")
    tables = CrashTables(full["units"], full["primary_person"], full["charges"], full["damages"])
    batch = batch_report(spark, tables, f"{root}/batch")
    assert as_bag(streamed.collect()) == as_bag(batch.collect())
    for i in range(1, 11):
        a_rows = spark.read.option("header", True).csv(f"{root}/streamed/Analysis_{i}").collect()
        b_rows = spark.read.option("header", True).csv(f"{root}/batch/Analysis_{i}").collect()
        assert as_bag(a_rows) == as_bag(b_rows), i
    # Nothing new arrived: the status is served without another run.
    again = refresh_report(spark, sources, f"{root}/landed", f"{root}/ck", f"{root}/streamed")
    assert as_bag(again.collect()) == as_bag(batch.collect())


def test_report_refresh_recomputes_only_affected_analyses(spark, root):
    from crashlens.streaming.report_stream import refresh_report

    d = data_dir("sf0.001")
    names = ("units", "primary_person", "charges", "damages")
    full = {t: spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in names}
    sources = {t: f"{root}/incoming/{t}" for t in names}
    for t in names:
        _land(full[t], sources[t], 0, waves=2)
    refresh_report(spark, sources, f"{root}/landed", f"{root}/ck", f"{root}/out").collect()
    before = {i: sorted(os.listdir(f"{root}/out/Analysis_{i}")) for i in range(1, 11)}
    _land(full["charges"], sources["charges"], 1, waves=2)
    status = {r.analysis: r for r in refresh_report(spark, sources, f"{root}/landed", f"{root}/ck",
                                                    f"{root}/out").collect()}
    assert list(status) == [f"Analysis_{i}" for i in range(1, 11)]
    assert all(r.succeeded for r in status.values())
    # Only the speeding analysis reads charges; every other folder is untouched.
    for i in range(1, 10):
        assert sorted(os.listdir(f"{root}/out/Analysis_{i}")) == before[i]
    want = a.speeding_makes(full["units"].filter("1 = 1"), full["primary_person"], full["charges"]).count()
    assert status["Analysis_10"].row_count == want


def test_report_refresh_catches_up_after_a_stop(spark, root):
    from crashlens.streaming.report_stream import land_new_files, refresh_report

    d = data_dir("sf0.001")
    names = ("units", "primary_person", "charges", "damages")
    full = {t: spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in names}
    sources = {t: f"{root}/incoming/{t}" for t in names}
    for t in names:
        _land(full[t], sources[t], 0, waves=2)
    refresh_report(spark, sources, f"{root}/landed", f"{root}/ck", f"{root}/out").collect()
    # New person files are landed, then the process stops before the analyses are refreshed.
    _land(full["primary_person"], sources["primary_person"], 1, waves=2)
    land_new_files(spark, sources["primary_person"], f"{root}/landed/primary_person", f"{root}/ck/primary_person")
    status = {r.analysis: r for r in refresh_report(spark, sources, f"{root}/landed", f"{root}/ck",
                                                    f"{root}/out").collect()}
    assert status["Analysis_5"].row_count == a.non_female_by_state(full["primary_person"]).count()
    males = spark.read.option("header", True).csv(f"{root}/out/Analysis_1").count()
    assert males == a.male_fatality_crashes(full["primary_person"]).count()


def test_report_refresh_waits_for_first_files(spark, root):
    from crashlens.streaming.report_stream import refresh_report

    d = data_dir("sf0.001")
    names = ("units", "primary_person", "charges", "damages")
    sources = {t: f"{root}/incoming/{t}" for t in names}
    # Only units have arrived; the other folders do not exist yet.
    _land(spark.read.parquet(os.path.join(d, "units.parquet")), sources["units"], 0, waves=1)
    status = refresh_report(spark, sources, f"{root}/landed", f"{root}/ck", f"{root}/out").collect()
    assert [r.analysis for r in status] == [f"Analysis_{i}" for i in range(1, 11)]
    for t in names[1:]:
        _land(spark.read.parquet(os.path.join(d, f"{t}.parquet")), sources[t], 0, waves=1)
    status = {r.analysis: r for r in refresh_report(spark, sources, f"{root}/landed", f"{root}/ck",
                                                    f"{root}/out").collect()}
    assert all(r.succeeded for r in status.values())
    person = spark.read.parquet(os.path.join(d, "primary_person.parquet"))
    assert status["Analysis_5"].row_count == a.non_female_by_state(person).count()
