"""What makes crashes deadly: casualty tables with subtotals, factors that meet, and odds of being killed."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators import distinct_rows, keyed_counts
from crashlens.plans.insights import FACTOR_COLUMNS

# Injury labels that leave open whether a person was killed.
UNKNOWN_SEVERITIES = ("NA", "UNKNOWN")
PROTECTION_COLUMNS = ("PRSN_REST_ID", "PRSN_EJCT_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_GNDR_ID")


def casualty_tables(units: DataFrame, person: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Persons, deaths and crashes by body style, person type and gender, with all subtotals.

    A column that is totalled over is NULL and its ``all_`` flag true; a NULL with a false flag is a missing
    label. Both sides are counted per unit key before they are joined. A crash counts once in every total that one
    of its persons belongs to: crashes are first counted by the set of labels that they have, so the totals are made
    from a few sets and not from every crash.
    """
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    labels = {"VEH_BODY_STYL_ID": "all_body_styles", "PRSN_TYPE_ID": "all_person_types", "PRSN_GNDR_ID": "all_genders"}
    killed = F.count_if(F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)
    persons = person.groupBy(*schema.UNIT_KEY, "PRSN_TYPE_ID", "PRSN_GNDR_ID").agg(
        F.count(F.lit(1)).alias("_np"), killed.alias("_nk")
    )
    joined = keyed_counts(u, "_nu", by=["VEH_BODY_STYL_ID"]).join(persons, list(schema.UNIT_KEY))

    def totals(row: Column) -> Column:
        """The totals that a row with these labels belongs to."""
        return F.array(
            *[
                F.struct(
                    *[(F.lit(None) if over else row[c]).cast("string").alias(c) for c, over in zip(labels, all_of)],
                    *[F.lit(over).alias(flag) for flag, over in zip(labels.values(), all_of)],
                )
                for all_of in product((False, True), repeat=len(labels))
            ]
        )

    rows = joined.groupBy(F.struct(*labels).alias("_row")).agg(
        F.sum(F.col("_nu") * F.col("_np")).alias("person_rows"), F.sum(F.col("_nu") * F.col("_nk")).alias("killed_rows")
    )
    rows = rows.select(F.explode(totals(F.col("_row"))).alias("_total"), "person_rows", "killed_rows", F.lit(0).alias("crashes"))
    # Every joined row has counts above 0. Reading them here too lets Spark remove copies once for both parts.
    counted = joined.where(F.col("_nu") * (F.col("_np") + F.col("_nk")) > 0)
    sets = counted.groupBy("CRASH_ID").agg(F.sort_array(F.collect_set(F.struct(*labels))).alias("_rows"))
    sets = sets.groupBy("_rows").agg(F.count(F.lit(1)).alias("crashes"))
    of_set = F.array_distinct(F.flatten(F.transform("_rows", totals)))
    crashes = sets.select(F.explode(of_set).alias("_total"), F.lit(0), F.lit(0), "crashes")
    return (
        rows.union(crashes)
        .groupBy("_total")
        .agg(*[F.sum(c).alias(c) for c in ("person_rows", "killed_rows", "crashes")])
        .select("_total.*", "person_rows", "killed_rows", "crashes")
    )


def contributing_factor_pairs(units: DataFrame) -> DataFrame:
    """Pairs of factors named in the same crash, and how much more often than by chance (``lift``).

    Each crash is reduced to its set of factor labels. It then counts once for every pair of them, once for
    every label (a pair with itself) and once as a crash (a pair of NULLs).
    """
    named = F.filter(F.array(*FACTOR_COLUMNS), lambda f: f.isNotNull() & (f != schema.NOT_AVAILABLE))
    factors = (
        units.select("CRASH_ID", F.explode_outer(named).alias("factor"))
        .groupBy("CRASH_ID")
        .agg(F.collect_set("factor").alias("factors"))
    )
    firsts = factors.select("factors", F.explode_outer("factors").alias("factor_a"))
    partners = F.filter("factors", lambda f: f >= F.col("factor_a"))
    counts = (
        firsts.select("factor_a", F.explode_outer(partners).alias("factor_b"))
        .groupBy("factor_a", "factor_b")
        .agg(F.count(F.lit(1)).alias("crashes"))
    )
    single = counts.where("factor_a = factor_b")
    all_crashes = factors.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        counts.where("factor_a < factor_b")
        .join(single.select("factor_a", F.col("crashes").alias("_a")), "factor_a")
        .join(single.select("factor_b", F.col("crashes").alias("_b")), "factor_b")
        .select(
            "factor_a",
            "factor_b",
            "crashes",
            (F.col("crashes").cast("double") * all_crashes / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
    )


def fatality_odds_ratios(person: DataFrame, columns: tuple[str, ...] = PROTECTION_COLUMNS) -> DataFrame:
    """How each label of ``columns`` changes a person's odds of being killed, the other labels held equal.

    A logistic regression with one coefficient per label (NULL is a label) and a penalty of half the sum of
    their squares. Persons are first counted per combination of labels; each Newton step is one pass over these
    counts that returns sums the size of the label list squared. Labels are form codes, a few dozen in all.
    Without both killed and other persons there is nothing to compare and the result is empty.
    """
    spark = person.sparkSession
    known = person.where(F.col("PRSN_INJRY_SEV_ID").isNotNull() & ~F.col("PRSN_INJRY_SEV_ID").isin(*UNKNOWN_SEVERITIES))
    cells = (
        known.groupBy(*columns)
        .agg(
            F.count(F.lit(1)).cast("double").alias("persons"),
            F.count_if(F.col("PRSN_INJRY_SEV_ID") == schema.KILLED).cast("double").alias("killed"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        label = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("label")) for c in columns]))
        totals = (
            cells.select(label.alias("_l"), "persons", "killed")
            .groupBy("_l.factor", "_l.label")
            .agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))
            .collect()
        )
        persons = sum(t.persons for t in totals) / len(columns)
        killed = sum(t.killed for t in totals) / len(columns)
        rows = []
        if 0 < killed < persons:
            places = {(t.factor, t.label): i for i, t in enumerate(totals, start=1)}
            weights = _fit_logistic(cells, columns, places, math.log(killed / (persons - killed)))
            rows = [(t.factor, t.label, int(t.persons), math.exp(w)) for t, w in zip(totals, weights[1:].tolist())]
    finally:
        cells.unpersist()
    return spark.createDataFrame(rows, "factor string, label string, person_rows bigint, odds_ratio double")


def _fit_logistic(cells: DataFrame, columns: tuple[str, ...], places: dict, intercept: float) -> np.ndarray:
    """Intercept and coefficients at the penalised optimum, by Newton steps that are halved when they overshoot."""
    size = len(places) + 1
    penalty = np.ones(size)
    penalty[0] = 0.0

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = cells.mapInPandas(_partial_sums(columns, places, weights), "place int, value double")
        total = np.zeros(1 + size + size * size)
        for place, value in sums.groupBy("place").agg(F.sum("value")).collect():
            total[place] = value
        loss = total[0] + 0.5 * float(penalty @ weights**2)
        slope = total[1 : size + 1] + penalty * weights
        return loss, slope, total[size + 1 :].reshape(size, size) + np.diag(penalty)

    weights = np.zeros(size)
    weights[0] = intercept
    loss, slope, curvature = evaluate(weights)
    while True:
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < 1e-5:
            return weights - step
        new = evaluate(weights - step)
        while new[0] > loss * (1 + 1e-12) and np.abs(step).max() >= 1e-5:
            step = step / 2
            new = evaluate(weights - step)
        weights = weights - step
        loss, slope, curvature = new


def _partial_sums(columns: tuple[str, ...], places: dict, weights: np.ndarray):
    """A task's share of the loss, its gradient and its second derivatives, as (place, value) rows."""
    size = len(weights)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            design = np.zeros((len(batch), size))
            design[:, 0] = 1.0
            for column in columns:
                found = [places[column, None if pd.isna(label) else label] for label in batch[column]]
                design[np.arange(len(batch)), found] = 1.0
            persons, killed = batch["persons"].to_numpy(), batch["killed"].to_numpy()
            log_odds = design @ weights
            chance = 1.0 / (1.0 + np.exp(-log_odds))
            total[0] += float(persons @ np.logaddexp(0.0, log_odds) - killed @ log_odds)
            total[1 : size + 1] += design.T @ (persons * chance - killed)
            total[size + 1 :] += (design.T @ (design * (persons * chance * (1 - chance))[:, None])).ravel()
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"place": filled.astype("int32"), "value": total[filled]})

    return sums
