"""Top-k lists, rank bands, per-group maxima and positions.

Ties are always broken by the group key, ascending with NULL last, so every run returns the
same rows. ``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those are merged, so a top-k never moves a whole table to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str], nulls_last_measure: bool = False) -> list[Column]:
    m = F.col(measure).desc_nulls_last() if nulls_last_measure else F.col(measure).desc()
    return [m, *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ``keys``."""
    return df.orderBy(*_order(measure, keys, nulls_last_measure=True)).limit(k)


def rank_band(df: DataFrame, measure: str, keys: Sequence[str], first: int, last: int) -> DataFrame:
    """Rows numbered ``first`` to ``last`` (1-based, no gaps) in descending ``measure`` order.

    NULL measures sort last. Planned as a top-``last`` followed by an offset, with no window.
    """
    return (
        df.orderBy(*_order(measure, keys, nulls_last_measure=True))
        .offset(first - 1)
        .limit(last - first + 1)
    )


def most_frequent_values(df: DataFrame, column: str, n: int, count_name: str = "_count") -> DataFrame:
    """The ``n`` commonest values of ``column`` with their row counts (NULL is a value)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, count_name, [column], n)


def rows_at_group_max(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest ``measure`` of their group; ties all kept.

    The maximum is an aggregate joined back on (group, measure), so no group is ever sorted
    or held whole by one task.
    """
    best = df.groupBy(*group).agg(F.max(measure).alias(measure))
    return df.join(best, [*group, measure], "left_semi").select(*df.columns)


def positions_within(df: DataFrame, group: Sequence[str], measure: str, name: str) -> DataFrame:
    """Adds ``name``: 1 + the number of rows of the same group with a strictly larger measure.

    The window runs over the distinct (group, measure) values with their multiplicity, so a
    partition holds one row per distinct measure value of a group, whatever the row count.
    """
    values = df.groupBy(*group, measure).agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy(*group)
        .orderBy(F.col(measure).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = values.select(
        *group, measure, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name)
    )
    return _attach(df, values, [*group, measure])


def positions(df: DataFrame, measure: str, name: str, buckets: int = 64) -> DataFrame:
    """Adds ``name``: 1 + the number of rows of ``df`` with a strictly larger ``measure``.

    Rows with a NULL measure come after all others. A global rank needs a global order, which
    a plain window would compute in a single task. Instead the distinct measure values are cut
    into ``buckets`` ranges at approximate quantiles (a bounded list computed once); each range
    is ranked in its own task and shifted by the row count of the ranges above it, a table of
    at most ``buckets + 1`` rows that is broadcast. The input is checkpointed first (see
    :func:`materialize`), so the quantile pass and the ranking do not compute it twice.
    """
    df = materialize(df)
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = [b for b in values.approxQuantile(measure, probs, 0.001) if b is not None]
    m = F.col(measure)
    if bounds:
        above = sum(F.when(F.lit(b) > m, 1).otherwise(0) for b in sorted(set(bounds)))
    else:
        above = F.lit(0)
    values = values.withColumn("_b", F.when(m.isNull(), F.lit(len(bounds) + 1)).otherwise(above))
    inside = Window.partitionBy("_b").orderBy(m.desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    values = values.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    totals = values.groupBy("_b").agg(F.sum("_n").alias("_t"))
    shift = totals.select(
        "_b",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_shift"),
    )
    values = values.join(F.broadcast(shift), "_b").select(
        measure, (F.col("_shift") + F.col("_before") + 1).cast("int").alias(name)
    )
    return _attach(df, values, [measure])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` to the session's checkpoint folder when one is configured.

    Used where one result feeds several jobs; the checkpoint cuts its lineage, so losing an
    executor never recomputes the upstream plan. Without a checkpoint folder ``df`` is
    returned unchanged.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def _attach(df: DataFrame, values: DataFrame, on: Sequence[str]) -> DataFrame:
    """Joins per-value results back to the rows, NULL matching NULL."""
    renamed = values.select(
        *[F.col(c).alias(f"_on_{i}") for i, c in enumerate(on)],
        *[c for c in values.columns if c not in on],
    )
    cond = None
    for i, c in enumerate(on):
        eq = F.col(c).eqNullSafe(F.col(f"_on_{i}"))
        cond = eq if cond is None else cond & eq
    return df.join(renamed, cond, "inner").drop(*[f"_on_{i}" for i in range(len(on))])
