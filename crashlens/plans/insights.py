"""Further road-safety questions over the same extracts.

* when fatalities happen, by month of the recorded death time;
* whether killed motorcyclists wore a helmet;
* what unlicensed drivers are charged with;
* which contributing factors units carry;
* how often drivers holding each licence endorsement are charged with speeding;
* which persons were charged with speeding more than once in one crash;
* how deadly units of each plate state are, per thousand distinct unit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import distinct_rows, joined_count_per_group, keyed_counts

UNLICENSED = "UNLICENSED"


def fatalities_by_death_month(person: DataFrame) -> DataFrame:
    """Killed person rows per calendar month of their recorded death time.

    Months are taken in UTC, as the times are recorded, whatever the session's time zone. Killed persons without a death time form the
    NULL month; placeholder dates such as 1901-01-01 are kept as they are, so they stay visible.
    """
    killed = person.filter(F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)
    days = F.floor(F.unix_micros("PRSN_DEATH_TIME") / F.lit(86_400_000_000)).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
    return killed.groupBy(month.alias("death_month")).agg(
        F.count(F.lit(1)).alias("killed_persons")
    )


def helmet_use_of_killed_motorcyclists(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Killed person rows on motorcycle units per helmet label, joined per distinct unit row."""
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    uc = keyed_counts(u, "_nu", where=F.col("VEH_BODY_STYL_ID").isin(*schema.TWO_WHEELER_STYLES))
    pc = keyed_counts(person, "_np", by=["PRSN_HELMET_ID"], where=F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)
    return joined_count_per_group([uc, pc], ["_nu", "_np"], ["PRSN_HELMET_ID"], "killed_persons")


def unlicensed_driver_charges(person: DataFrame, charges: DataFrame) -> DataFrame:
    """Charge rows per exact charge text for persons whose licence type is ``UNLICENSED``.

    Charges and persons meet on the person key (crash, unit, person number); both sides are
    counted per key first, so repeated person rows multiply their charges without fan-out.
    """
    pc = keyed_counts(person, "_np", keys=schema.PERSON_KEY, where=F.col("DRVR_LIC_TYPE_ID") == UNLICENSED)
    cc = keyed_counts(charges, "_nc", by=["CHARGE"], keys=schema.PERSON_KEY)
    return joined_count_per_group([cc, pc], ["_nc", "_np"], ["CHARGE"], "charge_rows", keys=schema.PERSON_KEY)


FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


def contributing_factor_counts(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Per exact factor label: distinct unit rows naming it in any of the three factor columns.

    A unit row naming the same label in two columns counts once for it. NULL factors are not
    labels; sentinels such as ``NA`` are kept as written.
    """
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    factors = F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in FACTOR_COLUMNS])))
    return (
        u.select(F.explode(factors).alias("factor"))
        .groupBy("factor")
        .agg(F.count(F.lit(1)).alias("unit_rows"))
    )


def endorsement_speeding_charges(endorsements: DataFrame, charges: DataFrame) -> DataFrame:
    """Per exact endorsement label: speeding charge rows of the persons holding it.

    Endorsements and charges meet on the person key; every endorsement row and every charge
    row count, both sides counted per key first.
    """
    ec = keyed_counts(endorsements, "_ne", by=["DRVR_LIC_ENDORS_ID"], keys=schema.PERSON_KEY)
    cc = keyed_counts(charges, "_nc", keys=schema.PERSON_KEY, where=p.is_speeding())
    return joined_count_per_group(
        [ec, cc], ["_ne", "_nc"], ["DRVR_LIC_ENDORS_ID"], "speeding_charge_rows", keys=schema.PERSON_KEY
    )


def speeding_repeaters(charges: DataFrame, threshold: int = 1) -> DataFrame:
    """Persons (crash, unit, person number) with more than ``threshold`` speeding charge rows."""
    return (
        charges.filter(p.is_speeding())
        .groupBy(*schema.PERSON_KEY)
        .agg(F.count(F.lit(1)).alias("speeding_charge_rows"))
        .filter(F.col("speeding_charge_rows") > threshold)
    )


def killed_per_thousand_units_by_plate_state(
    units: DataFrame, person: DataFrame, units_distinct: bool = False
) -> DataFrame:
    """Per non-numeric plate-state code: distinct unit rows, killed person rows joined to them,
    and killed persons per thousand unit rows.

    Both counts come from one per-(unit key, state) aggregate of distinct units; killed
    persons are counted per unit key and joined one-to-one.
    """
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    uc = keyed_counts(u, "_nu", by=["VEH_LIC_STATE_ID"], where=p.is_not_numeric_code("VEH_LIC_STATE_ID"))
    kc = keyed_counts(person, "_nk", where=F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)
    per_state = uc.join(kc, list(schema.UNIT_KEY), "left").groupBy("VEH_LIC_STATE_ID").agg(
        F.sum("_nu").cast("bigint").alias("unit_rows"),
        F.coalesce(F.sum(F.col("_nu") * F.col("_nk")), F.lit(0)).cast("bigint").alias("killed_persons"),
    )
    return per_state.withColumn(
        "killed_per_thousand_units", F.col("killed_persons") * F.lit(1000.0) / F.col("unit_rows")
    )


def injury_severity_by_restraint(person: DataFrame) -> DataFrame:
    """Person rows per restraint label and injury severity, and their share of the restraint's rows."""
    pairs = person.groupBy("PRSN_REST_ID", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    of_restraint = F.sum("person_rows").over(Window.partitionBy("PRSN_REST_ID"))
    return pairs.withColumn("restraint_share", F.col("person_rows") / of_restraint)


def ejection_deaths_by_body_style(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """All and killed person rows per body style and ejection label, joined per distinct unit row."""
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    killed = F.coalesce(F.col("PRSN_INJRY_SEV_ID") == schema.KILLED, F.lit(False))
    uc = keyed_counts(u, "_nu", by=["VEH_BODY_STYL_ID"])
    pc = keyed_counts(person.withColumn("_killed", killed), "_np", by=["PRSN_EJCT_ID", "_killed"])
    labels = ["VEH_BODY_STYL_ID", "PRSN_EJCT_ID"]
    rows = joined_count_per_group([uc, pc], ["_nu", "_np"], [*labels, "_killed"], "n")
    deaths = F.coalesce(F.sum(F.when(F.col("_killed"), F.col("n"))), F.lit(0)).cast("bigint")
    return rows.groupBy(*labels).agg(F.sum("n").cast("bigint").alias("person_rows"), deaths.alias("killed_rows"))
