"""Rows that may match a set of keys, found without shuffling them.

The set is reduced to a bit map of fixed size: each key sets the bit that its hash names. The bit map is broadcast,
so wide rows stay where they are. A row whose bit is not set is certainly not in the set. One whose bit is set is in
it, or shares the bit by chance, so an exact comparison has to follow, but only for those rows. With more keys more
rows are compared; the result of the comparison never depends on the bit map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each holds 64 bits.
SLOTS = 1 << 21


def key_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of some columns; NULLs leave it as it is, so different keys can have the same."""
    return F.xxhash64(F.struct(*columns))


def split_by_keys(rows: DataFrame, columns: Sequence[str], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of ``keys`` in ``columns``, and all those that certainly have none.

    ``keys`` has one column, each key's :func:`key_hash`.
    """
    hashes = keys.toDF("_hash")
    slot = F.pmod("_hash", F.lit(SLOTS)).cast("int")
    place = F.shiftrightunsigned("_hash", 58).cast("int")
    bits = hashes.select(slot.alias("_slot"), place.alias("_place")).groupBy("_slot").agg(
        F.expr("bit_or(shiftleft(1L, _place))").alias("_bits")
    )
    hashed = rows.withColumn("_hash", key_hash(columns))
    marked = hashed.join(F.broadcast(bits), slot == F.col("_slot"), "left")
    found = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
