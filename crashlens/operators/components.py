"""Groups of connected items, from links between pairs of them.

Links are rewired until every item of a group points at the group's smallest: in each pass the larger neighbours
of an item are tied to its smallest neighbour, then the smaller ones. The number of passes grows with the logarithm
of the longest chain. An item with very many links never has them gathered in one task (see :func:`join_per_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import materialize

FREQUENT_SHARE = 1 / 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, rows_of_key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which holds one row per key.

    ``rows_of_key`` names a column of ``per_key`` with the number of rows that have the key, and ``total`` is their
    sum. Keys with over a thousandth of all rows, of which there are fewer than a thousand, are broadcast, so their
    rows stay where they are. All others are shuffled by key.
    """
    frequent = F.col(rows_of_key) > total * FREQUENT_SHARE
    few = F.broadcast(per_key.where(frequent))
    others = rows.join(F.broadcast(per_key.where(frequent).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(per_key.where(~frequent), key))


def _kept(df: DataFrame) -> DataFrame:
    """The rows computed once: checkpointed, or cached in a session without a checkpoint folder."""
    return materialize(df) if df.sparkSession.sparkContext.getCheckpointDir() else df.persist()


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("item", "other").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_groups(links: DataFrame) -> DataFrame:
    """``links`` has the columns ``a`` and ``b``, of any type with an order; rows where they are equal link nothing.

    Returns ``item`` and ``smallest``, the smallest item of its group, for every item that is linked to another,
    the smallest itself included. Repeated links and their direction don't matter.
    """
    pairs = links.select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("other"))
    links = _kept(pairs.where("item > other").distinct())
    state, before = _summary(links), None
    while state[0] and state != before:
        both = links.union(links.select("other", "item"))
        lowest = both.groupBy("item").agg(F.min("other").alias("low"), F.count("*").alias("n"))
        larger = (
            join_per_key(both, lowest, "item", "n", 2 * state[0])
            .where("other > item")
            .select(F.col("other").alias("item"), F.least("item", "low").alias("other"))
            .distinct()
        )
        larger = _kept(larger)
        lowest = larger.groupBy("item").agg(F.min("other").alias("low"), F.count("*").alias("n"))
        smaller = join_per_key(larger, lowest, "item", "n", larger.count()).where("other > low")
        links = _kept(lowest.select("item", "low").union(smaller.select("other", "low")).distinct().toDF("item", "other"))
        state, before = _summary(links), state
    groups = links.toDF("item", "smallest")
    return groups.union(groups.select("smallest", "smallest").distinct())
