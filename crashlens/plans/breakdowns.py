"""Full breakdowns behind the report's top lists, for drilling into a result.

Each returns every group, not just a top list, and each agrees with the report analysis it
extends (for example, the killed-driver breakdown's ``NOT DEPLOYED`` rows are the counts the
airbag analysis ranks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import distinct_rows, joined_count_per_group, keyed_counts, positions, positions_within
from crashlens.plans import analyses


def _u(units: DataFrame, units_distinct: bool) -> DataFrame:
    return units if units_distinct else distinct_rows(units, schema.UNIT_KEY)


def casualties_by_make(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Every known make with its injuries plus deaths and its position (ties share one)."""
    return positions(analyses.casualties_per_make(units, units_distinct), "Number_of_Injuries_Deaths", "position")


def ethnicity_counts_by_body_style(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Joined rows per (body style, ethnicity) with the ethnicity's rank within its style."""
    counts = analyses.ethnicity_counts(units, person, units_distinct)
    return positions_within(counts, ["VEH_BODY_STYL_ID"], "person_count", "style_rank")


def alcohol_zip_counts(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Per driver ZIP: alcohol-related joined rows and distinct crashes among them."""
    u = keyed_counts(_u(units, units_distinct), "_nu", where=p.mentions_alcohol())
    pp = keyed_counts(person, "_np", by=["DRVR_ZIP"], where=F.col("DRVR_ZIP").isNotNull())
    joined = u.join(pp, list(schema.UNIT_KEY), "inner")
    return joined.groupBy("DRVR_ZIP").agg(
        F.sum(F.col("_nu") * F.col("_np")).cast("bigint").alias("Number_of_Alcohol_Crashes"),
        F.count_distinct("CRASH_ID").cast("bigint").alias("alcohol_crashes"),
    )


def crash_unit_summary(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Per crash: distinct unit numbers, reported deaths and injuries, and persons killed."""
    per_unit = (
        _u(units, units_distinct)
        .groupBy("CRASH_ID", "UNIT_NBR")
        .agg(F.sum("DEATH_CNT").alias("_d"), F.sum("TOT_INJRY_CNT").alias("_i"))
    )
    u = per_unit.groupBy("CRASH_ID").agg(
        F.count("UNIT_NBR").alias("units"),
        F.sum("_d").alias("deaths"),
        F.sum("_i").alias("injuries"),
    )
    killed = person.groupBy("CRASH_ID").agg(
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == schema.KILLED, F.lit(1))).alias("persons_killed")
    )
    zero = F.lit(0).cast("bigint")
    return u.join(killed, "CRASH_ID", "full_outer").select(
        "CRASH_ID",
        F.coalesce(F.col("units"), zero).cast("bigint").alias("units"),
        F.coalesce(F.col("deaths"), zero).cast("bigint").alias("deaths"),
        F.coalesce(F.col("injuries"), zero).cast("bigint").alias("injuries"),
        F.coalesce(F.col("persons_killed"), zero).cast("bigint").alias("persons_killed"),
    )


def hit_and_run_by_licence_type(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Hit-and-run joined rows per licence type of the unit's primary person (NULL a group)."""
    u = keyed_counts(_u(units, units_distinct), "_nu", where=F.col("VEH_HNR_FL") == schema.HIT_AND_RUN)
    pp = keyed_counts(person, "_np", by=["DRVR_LIC_TYPE_ID"])
    return joined_count_per_group([u, pp], ["_nu", "_np"], ["DRVR_LIC_TYPE_ID"], "hit_and_run_rows")


def killed_drivers_by_airbag_status(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Killed-driver joined rows per (make, airbag status), NULLs as their own groups."""
    pp = keyed_counts(person, "_np", by=["PRSN_AIRBAG_ID"], where=p.is_killed_driver())
    u = keyed_counts(_u(units, units_distinct), "_nu", by=["VEH_MAKE_ID"])
    return joined_count_per_group([u, pp], ["_nu", "_np"], ["VEH_MAKE_ID", "PRSN_AIRBAG_ID"], "killed_drivers")


def injury_totals_by_body_style(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Distinct unit rows, injuries and deaths per body style (sums NULL when all NULL)."""
    return (
        _u(units, units_distinct)
        .groupBy("VEH_BODY_STYL_ID")
        .agg(
            F.count(F.lit(1)).alias("unit_rows"),
            F.sum("TOT_INJRY_CNT").cast("bigint").alias("injuries"),
            F.sum("DEATH_CNT").cast("bigint").alias("deaths"),
        )
    )


def charge_label_counts(charges: DataFrame) -> DataFrame:
    """Charge rows per exact charge text, flagged when the text counts as speeding."""
    return charges.groupBy("CHARGE").agg(
        F.count(F.lit(1)).alias("charge_rows"),
    ).select("CHARGE", "charge_rows", p.is_speeding("CHARGE").alias("is_speeding"))


def damaged_property_crashes(damages: DataFrame) -> DataFrame:
    """Distinct crashes and entry rows per exact damaged-property text."""
    per_crash = damages.groupBy("DAMAGED_PROPERTY", "CRASH_ID").agg(F.count(F.lit(1)).alias("_n"))
    return per_crash.groupBy("DAMAGED_PROPERTY").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("_n").cast("bigint").alias("entry_rows"),
    )


def drivers_per_label(df: DataFrame, label: str) -> DataFrame:
    """Distinct drivers (CRASH_ID, UNIT_NBR, PRSN_NBR) and rows per exact label (NULL a group)."""
    per_driver = df.groupBy(label, *schema.PERSON_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_driver.groupBy(label).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.sum("_n").cast("bigint").alias("entry_rows"),
    )


def licence_endorsement_counts(endorsements: DataFrame) -> DataFrame:
    return drivers_per_label(endorsements, "DRVR_LIC_ENDORS_ID")


def licence_restriction_counts(restrictions: DataFrame) -> DataFrame:
    return drivers_per_label(restrictions, "DRVR_LIC_RESTRIC_ID")
