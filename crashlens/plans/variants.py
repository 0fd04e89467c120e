"""Analyses that answer the question each report analysis states, where the report's own
definition answers a narrower or different one.

* male fatality crash *count* instead of the list;
* airbag fatalities restricted to cars;
* the licence state with most crashes free of any female person (counting crashes);
* alcohol ZIP codes counting distinct car crashes;
* severe damage where no property other than ``NONE`` was reported (not "some ``NONE`` row");
* speeding makes with plate states ranked by charges rather than by units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import distinct_keys, distinct_rows, joined_count_per_group, keyed_counts, positions, top_k
from crashlens.plans import analyses


def male_fatality_crash_count(person: DataFrame, threshold: int = 2) -> DataFrame:
    """Number of crashes with more than ``threshold`` killed male person rows."""
    crashes = analyses.male_fatality_crashes(person, threshold)
    return crashes.agg(F.count(F.lit(1)).cast("bigint").alias("Number_of_Crashes"))


def airbag_fatality_car_makes(units: DataFrame, person: DataFrame, k: int = 5, units_distinct: bool = False) -> DataFrame:
    """Top ``k`` car makes by killed drivers whose airbag did not deploy."""
    return analyses.airbag_fatality_makes(units, person, k, cars_only=True, units_distinct=units_distinct)


def top_state_without_females(person: DataFrame, k: int = 1) -> DataFrame:
    """The licence state with the most distinct crashes that involve no female person.

    Both sides are reduced to distinct crash ids (and states) before the anti join, so a
    crash with many person rows is one row per state when it is shuffled.
    """
    female_crashes = distinct_keys(person, ["CRASH_ID"], where=F.col("PRSN_GNDR_ID") == schema.FEMALE)
    state_crashes = person.filter(p.is_named_state()).select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
    counts = (
        state_crashes.join(female_crashes, "CRASH_ID", "left_anti")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("Number_of_Crashes"))
    )
    return top_k(counts, "Number_of_Crashes", ["DRVR_LIC_STATE_ID"], k)


def alcohol_zip_car_crashes(units: DataFrame, person: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIP codes by distinct car crashes with alcohol as a factor.

    Distinct crash counts do not change when unit rows repeat, so units are not deduplicated:
    the qualifying unit keys are reduced to distinct keys and semi-joined with persons.
    """
    unit_keys = distinct_keys(units, where=p.is_car() & p.mentions_alcohol())
    zip_crashes = (
        person.filter(F.col("DRVR_ZIP").isNotNull())
        .select("CRASH_ID", "UNIT_NBR", "DRVR_ZIP")
        .distinct()
        .join(unit_keys, list(schema.UNIT_KEY), "left_semi")
        .select("DRVR_ZIP", "CRASH_ID")
        .distinct()
    )
    counts = zip_crashes.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("Number_of_Crashes"))
    return top_k(counts, "Number_of_Crashes", ["DRVR_ZIP"], k)


def severe_damage_no_property(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with an insured, badly damaged car and no reported property other than ``NONE``."""
    crashes = distinct_keys(units, ["CRASH_ID"], where=p.is_insured_severe_car())
    reported = distinct_keys(
        damages,
        ["CRASH_ID"],
        where=F.col("DAMAGED_PROPERTY").isNotNull() & (F.col("DAMAGED_PROPERTY") != schema.NO_PROPERTY),
    )
    return crashes.join(reported, "CRASH_ID", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("Count_HighDamage_NoPropDamage_Insured")
    )


def charge_rows_per_state(units: DataFrame, charges: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Charge rows joined to distinct units, per non-numeric plate-state code (NULL kept)."""
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    uc = keyed_counts(u, "_nu", by=["VEH_LIC_STATE_ID"], where=p.is_not_numeric_code("VEH_LIC_STATE_ID"))
    cc = keyed_counts(charges, "_nc")
    return joined_count_per_group([cc, uc], ["_nc", "_nu"], ["VEH_LIC_STATE_ID"], "charge_rows")


def offence_state_ranking(units: DataFrame, charges: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Plate-state codes with their charge rows and position (ties share a position)."""
    counts = charge_rows_per_state(units, charges, units_distinct)
    return positions(counts, "charge_rows", "position")


def speeding_makes_offence_states(
    units: DataFrame, person: DataFrame, charges: DataFrame, k: int = 5, n_states: int = 25, units_distinct: bool = False
) -> DataFrame:
    """Speeding makes with the plate-state list ranked by charge rows instead of unit rows."""
    return analyses.speeding_makes(
        units, person, charges, k=k, n_states=n_states, states_by="charges", units_distinct=units_distinct
    )
