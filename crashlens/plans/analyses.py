"""The ten road-safety analyses of the crash report.

Each analysis is a pure, lazy function of DataFrames. ``units`` is the raw units table; every
analysis that needs distinct unit rows removes exact copies itself (callers that run several
analyses pass an already deduplicated table and ``units_distinct=True``). ``person``,
``charges`` and ``damages`` are used as given, repeated rows included.

Joins on the unit key never materialise joined rows: each side is first counted per key
(see :mod:`crashlens.operators.joins`), which makes the plans immune to hot keys such as a
catch-all crash record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import (
    distinct_keys,
    distinct_rows,
    joined_count_per_group,
    keyed_counts,
    most_frequent_values,
    rank_band,
    rows_at_group_max,
    top_k,
)


def _distinct(units: DataFrame, units_distinct: bool, where: Column | None = None) -> DataFrame:
    """Distinct unit rows, of those passing ``where`` only; ``units_distinct`` says that ``units`` has no copies.

    Copies pass a filter together, so it comes first: rows that an analysis never counts aren't searched for copies.
    """
    if where is not None:
        units = units.filter(where)
    return units if units_distinct else distinct_rows(units, schema.UNIT_KEY)


def _one_count(df: DataFrame, name: str) -> DataFrame:
    """A one-row count, 0 on empty input."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def male_fatality_crashes(person: DataFrame, threshold: int = 2) -> DataFrame:
    """Crashes with more than ``threshold`` killed male person rows, with that number."""
    return (
        person.filter(p.is_killed_male())
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("Number_of_Males_Killed"))
        .filter(F.col("Number_of_Males_Killed") > threshold)
    )


def two_wheeler_count(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Number of distinct unit rows whose body style is a motorcycle."""
    u = _distinct(units, units_distinct, where=F.col("VEH_BODY_STYL_ID").isin(*schema.TWO_WHEELER_STYLES))
    return _one_count(u, "Number_of_Crashed_TwoWheelers")


def airbag_fatality_makes(
    units: DataFrame, person: DataFrame, k: int = 5, cars_only: bool = False, units_distinct: bool = False
) -> DataFrame:
    """Top ``k`` makes by joined rows of killed drivers whose airbag did not deploy."""
    unit_filter = p.is_known_make()
    if cars_only:
        unit_filter = unit_filter & p.is_car()
    pp = keyed_counts(
        person,
        "_np",
        where=p.is_killed_driver() & (F.col("PRSN_AIRBAG_ID") == schema.AIRBAG_NOT_DEPLOYED),
    )
    u = keyed_counts(_distinct(units, units_distinct), "_nu", by=["VEH_MAKE_ID"], where=unit_filter)
    counts = joined_count_per_group([u, pp], ["_nu", "_np"], ["VEH_MAKE_ID"], "Number_of_Undeployed_Airbag")
    return top_k(counts, "Number_of_Undeployed_Airbag", ["VEH_MAKE_ID"], k)


def licensed_hit_and_run(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Joined unit-person rows of hit-and-run units whose person holds a valid licence."""
    u = keyed_counts(_distinct(units, units_distinct, where=F.col("VEH_HNR_FL") == schema.HIT_AND_RUN), "_nu")
    pp = keyed_counts(person, "_np", where=p.has_valid_licence())
    joined = u.join(pp, list(schema.UNIT_KEY), "inner")
    return joined.agg(
        F.coalesce(F.sum(F.col("_nu") * F.col("_np")), F.lit(0)).cast("bigint").alias(
            "Number_of_ValidLicense_HitAndRun"
        )
    )


def non_female_by_state(person: DataFrame) -> DataFrame:
    """Licence states ranked by persons whose gender is known and not female."""
    counts = (
        person.filter((F.col("PRSN_GNDR_ID") != schema.FEMALE) & p.is_named_state())
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("Number_of_Accidents_No_Females"))
    )
    return counts.orderBy(
        F.col("Number_of_Accidents_No_Females").desc(), F.col("DRVR_LIC_STATE_ID").asc_nulls_last()
    )


def casualties_per_make(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Sum of injuries plus deaths per known make; a row with either count NULL adds nothing."""
    return (
        _distinct(units, units_distinct)
        .filter(p.is_known_make())
        .groupBy("VEH_MAKE_ID")
        .agg(
            F.sum(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("bigint").alias("Number_of_Injuries_Deaths")
        )
    )


def casualty_rank_band(units: DataFrame, first: int = 3, last: int = 5, units_distinct: bool = False) -> DataFrame:
    """Makes numbered ``first`` to ``last`` by injuries plus deaths, NULL sums last."""
    return rank_band(
        casualties_per_make(units, units_distinct), "Number_of_Injuries_Deaths", ["VEH_MAKE_ID"], first, last
    )


def ethnicity_counts(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Joined rows per (body style, ethnicity), sentinels and NULLs dropped on both sides."""
    u = keyed_counts(
        _distinct(units, units_distinct), "_nu", by=["VEH_BODY_STYL_ID"], where=p.is_reported_body_style()
    )
    pp = keyed_counts(person, "_np", by=["PRSN_ETHNICITY_ID"], where=p.is_reported_ethnicity())
    return joined_count_per_group(
        [u, pp], ["_nu", "_np"], ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], "person_count"
    )


def top_ethnicity_by_body_style(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Per body style, every ethnicity with the style's largest joined-row count."""
    counts = ethnicity_counts(units, person, units_distinct)
    return rows_at_group_max(counts, ["VEH_BODY_STYL_ID"], "person_count").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"
    )


def alcohol_rows_per_zip(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Joined rows per driver ZIP where either contributing factor names alcohol."""
    u = keyed_counts(_distinct(units, units_distinct, where=p.mentions_alcohol()), "_nu")
    pp = keyed_counts(person, "_np", by=["DRVR_ZIP"], where=F.col("DRVR_ZIP").isNotNull())
    return joined_count_per_group([u, pp], ["_nu", "_np"], ["DRVR_ZIP"], "Number_of_Alcohol_Crashes")


def alcohol_zip_codes(units: DataFrame, person: DataFrame, k: int = 5, units_distinct: bool = False) -> DataFrame:
    """Top ``k`` driver ZIP codes by alcohol-related joined rows."""
    return top_k(alcohol_rows_per_zip(units, person, units_distinct), "Number_of_Alcohol_Crashes", ["DRVR_ZIP"], k)


def insured_severe_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with an insured, badly damaged car and a damaged-property entry ``NONE``.

    Only distinct crash ids matter, so neither table is deduplicated: each side is reduced to
    its distinct qualifying crash ids and the two are semi-joined.
    """
    crashes = distinct_keys(units, ["CRASH_ID"], where=p.is_insured_severe_car())
    none = distinct_keys(damages, ["CRASH_ID"], where=F.col("DAMAGED_PROPERTY") == schema.NO_PROPERTY)
    return _one_count(crashes.join(none, "CRASH_ID", "left_semi"), "Count_HighDamage_NoPropDamage_Insured")


def top_plate_states(units: DataFrame, n: int = 25, units_distinct: bool = False) -> DataFrame:
    """The ``n`` commonest non-numeric plate-state codes (NULL included) among distinct units."""
    u = _distinct(units, units_distinct).filter(p.is_not_numeric_code("VEH_LIC_STATE_ID"))
    return most_frequent_values(u, "VEH_LIC_STATE_ID", n, "unit_count")


def top_vehicle_colours(units: DataFrame, n: int = 10, units_distinct: bool = False) -> DataFrame:
    """The ``n`` commonest colour codes among distinct units, NULL and ``NA`` excluded."""
    u = _distinct(units, units_distinct).filter(p.is_listed_colour())
    return most_frequent_values(u, "VEH_COLOR_ID", n, "unit_count")


def unit_profile(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Distinct unit rows counted per (unit key, make, plate state, colour), as ``_nu``.

    The speeding analysis derives its plate-state list, its colour list and its per-unit
    weights from this one aggregate. The three branches share the same plan below it, so
    Spark evaluates the all-column deduplication once and reuses its shuffle output. Unit
    keys are never NULL in the extracts; stating it here keeps the NOT NULL filter that the
    key joins imply identical in all three branches.
    """
    keyed = F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()
    return (
        _distinct(units, units_distinct)
        .filter(keyed)
        .groupBy(*schema.UNIT_KEY, "VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID")
        .agg(F.count(F.lit(1)).alias("_nu"))
    )


def top_listed(counts: DataFrame, column: str, weight: str, n: int, excluded: Column) -> DataFrame:
    """The ``n`` values of ``column`` with the largest summed ``weight``, ``excluded`` ones left out.

    Excluded values are ranked after all others and removed after the limit, so the filter
    stays above the shared aggregate instead of being pushed into it.
    """
    totals = counts.groupBy(column).agg(F.sum(weight).alias("_total")).withColumn(
        "_excluded", F.coalesce(excluded, F.lit(False))
    )
    top = totals.orderBy(
        F.col("_excluded").asc(), F.col("_total").desc(), F.col(column).asc_nulls_last()
    ).limit(n)
    return top.filter(~F.col("_excluded")).select(column)


def units_in_lists(profile: DataFrame, states: DataFrame, colours: DataFrame) -> DataFrame:
    """Per (unit key, make): distinct unit rows whose plate state and colour are both listed.

    The lists are broadcast (at most a few dozen values) and joined null-safely with NULL
    removed from them, which keeps "NULL never matches" while stopping Spark from inferring
    NOT NULL filters that would push below the shared aggregate and duplicate it.
    """
    s = states.filter(F.col("VEH_LIC_STATE_ID").isNotNull()).select(F.col("VEH_LIC_STATE_ID").alias("_state"))
    c = colours.filter(F.col("VEH_COLOR_ID").isNotNull()).select(F.col("VEH_COLOR_ID").alias("_colour"))
    listed = profile.join(F.broadcast(s), F.col("VEH_LIC_STATE_ID").eqNullSafe(F.col("_state"))).join(
        F.broadcast(c), F.col("VEH_COLOR_ID").eqNullSafe(F.col("_colour"))
    )
    return listed.groupBy(*schema.UNIT_KEY, "VEH_MAKE_ID").agg(F.sum("_nu").alias("_nu"))


def speeding_makes(
    units: DataFrame,
    person: DataFrame,
    charges: DataFrame,
    k: int = 5,
    n_states: int = 25,
    n_colours: int = 10,
    states_by: str = "units",
    units_distinct: bool = False,
) -> DataFrame:
    """Top ``k`` makes by speeding charges of licensed drivers in common colours and states.

    The plate-state list holds the ``n_states`` commonest non-numeric codes (NULL may take a
    place but never matches), ranked by distinct unit rows, or by charge rows joined to them
    when ``states_by="charges"``. The colour list holds the ``n_colours`` commonest codes other
    than NULL and ``NA``. Both lists are bounded by their literal limits and are broadcast. A
    NULL make keeps its group with count 0, since only non-NULL makes are counted.
    """
    profile = unit_profile(units, units_distinct)
    cc = keyed_counts(charges, "_nc")
    if states_by == "units":
        state_counts = profile
        state_weight = "_nu"
    elif states_by == "charges":
        state_counts = profile.join(cc, list(schema.UNIT_KEY), "inner").select(
            "VEH_LIC_STATE_ID", (F.col("_nu") * F.col("_nc")).alias("_w")
        )
        state_weight = "_w"
    else:
        raise ValueError(f"states_by must be 'units' or 'charges', not {states_by!r}")
    states = top_listed(
        state_counts, "VEH_LIC_STATE_ID", state_weight, n_states, p.is_numeric_code("VEH_LIC_STATE_ID")
    )
    colours = top_listed(profile, "VEH_COLOR_ID", "_nu", n_colours, p.is_unlisted_colour())
    uc = units_in_lists(profile, states, colours)
    pc = keyed_counts(person, "_np", where=p.has_valid_licence())
    sc = keyed_counts(charges, "_nc", where=p.is_speeding())
    counts = joined_count_per_group(
        [sc, pc, uc],
        ["_nc", "_np", "_nu"],
        ["VEH_MAKE_ID"],
        "Number_of_Speeding_Offences",
        counted=F.col("VEH_MAKE_ID").isNotNull(),
    )
    return top_k(counts, "Number_of_Speeding_Offences", ["VEH_MAKE_ID"], k)
