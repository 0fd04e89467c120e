"""Joins on the unit key that never materialise the joined rows.

Most analyses only count joined rows. An inner join on (CRASH_ID, UNIT_NBR) yields, per key,
``left rows x right rows`` combinations, so a count per group equals the sum over keys of the
product of per-key counts. Each side is therefore aggregated to one row per key (and per grouping
attribute) before the join. The aggregation combines map-side, so a hot key - a catch-all crash
or a unit repeated many times - shrinks to one row per task before the shuffle, and the join
itself becomes one-to-one on keys with no fan-out and no skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.schema import UNIT_KEY


def keyed_counts(
    df: DataFrame,
    weight: str,
    by: Sequence[str] = (),
    keys: Sequence[str] = UNIT_KEY,
    where: Column | None = None,
) -> DataFrame:
    """Rows per key (and per ``by`` attribute), after an optional filter, as column ``weight``."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias(weight))


def joined_count_per_group(
    sides: Sequence[DataFrame],
    weights: Sequence[str],
    group_by: Sequence[str],
    name: str,
    keys: Sequence[str] = UNIT_KEY,
    counted: Column | None = None,
) -> DataFrame:
    """Number of inner-joined rows per group, computed from per-key counts of each side.

    ``sides`` are outputs of :func:`keyed_counts`; ``group_by`` columns come from any side.
    ``counted`` optionally zeroes the product for rows whose group value must not be counted
    (for example ``count(col)`` semantics that skip NULL).
    """
    joined = sides[0]
    for side in sides[1:]:
        joined = joined.join(side, list(keys), "inner")
    product = F.lit(1).cast("bigint")
    for w in weights:
        product = product * F.col(w)
    if counted is not None:
        product = F.when(counted, product).otherwise(F.lit(0).cast("bigint"))
    return joined.groupBy(*group_by).agg(F.sum(product).cast("bigint").alias(name))


def distinct_keys(df: DataFrame, keys: Sequence[str] = UNIT_KEY, where: Column | None = None) -> DataFrame:
    """Distinct key values of the rows passing ``where``; used as the small side of semi joins."""
    if where is not None:
        df = df.filter(where)
    return df.select(*keys).distinct()
