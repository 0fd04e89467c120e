"""Removal of rows repeated in every column.

Most rows of an extract have no copy. Rows are first counted by a hash, which moves a few bytes per row. Those whose
hash occurs once are kept as they are, without a shuffle. Only the others are compared in full, by
a two-phase hash aggregate keyed by the whole row: each task first collapses the copies it holds, so even a single
row copied into a third of the table costs one row per task on the wire. Filters applied after it on any column are
pushed below it by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.candidates import key_hash, split_by_keys


def distinct_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every distinct row once; NULL equals NULL; all columns unchanged.

    ``df`` is read three times, so it should be a table or something as cheap to read. ``keys`` are columns that
    different rows seldom share, all columns by default. Copies share them too, so only they are read to find the
    rows that may have copies. The result doesn't depend on them.
    """
    repeated, single = split_repeated(df, keys or df.columns)
    return single.union(distinct_in_full(repeated))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may share their ``keys`` with another row, and all those that certainly do not."""
    hashes = df.groupBy(key_hash(keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    return split_by_keys(df, keys, hashes.where("_rows > 1").select("_hash"))


def distinct_in_full(df: DataFrame) -> DataFrame:
    """Every distinct row once, for tables with many copies: all rows are shuffled.

    The row is grouped as one struct key rather than as one key per column: the same semantics with a smaller
    generated aggregation, and filters on any column still reach the scan.
    """
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("_row")).distinct().select("_row.*")


def versions_per_key(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Per key: number of distinct row versions and number of rows, copies included.

    Two aggregations, both with map-side combine: rows are first counted per distinct value
    of all columns, then folded per key.
    """
    counted = df.groupBy(F.struct(*[F.col(c) for c in df.columns]).alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return counted.groupBy(*[F.col(f"_row.{k}").alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("total_rows"),
    )
