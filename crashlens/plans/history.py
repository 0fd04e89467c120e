"""The history of a table over successive full deliveries: what each one added, changed or withdrew.

Two tables grow by one part per delivery: the row versions that it started, and the ends of those that it ended. A
delivery therefore costs storage for its changes only. Parts are named by the delivery's number, so one that was cut
short is written again, and one that was finished is left alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.operators.candidates import key_hash, split_by_keys
from crashlens.schema import UNIT_KEY
from crashlens.sources.sinks import path_exists, was_written

ADDED, CHANGED, WITHDRAWN = "added", "changed", "withdrawn"


def _parts(spark: SparkSession, folder: str, part: str, schema: StructType, before: int) -> DataFrame:
    """What deliveries before that number left in one of the two tables."""
    schema = StructType([*schema.fields]).add("delivery", "integer")
    if not path_exists(spark, f"{folder}/{part}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{part}").where(F.col("delivery") < before)


def _started(spark: SparkSession, folder: str, row: StructType, before: int) -> DataFrame:
    """Every row version with its first delivery."""
    started = _parts(spark, folder, "started", StructType([*row.fields]).add("started_by", "string"), before)
    return started.withColumnRenamed("delivery", "first_delivery")


def _ended(spark: SparkSession, folder: str, row: StructType, keys: Sequence[str], before: int) -> DataFrame:
    """How and when row versions ended, by key and first delivery."""
    ends = StructType([row[k] for k in keys]).add("first_delivery", "integer").add("ended_by", "string")
    ended = _parts(spark, folder, "ended", ends, before)
    return ended.select(*keys, "first_delivery", "ended_by", (F.col("delivery") - 1).alias("last_delivery"))


def _content(columns: Sequence[str]) -> Column:
    """128 bits that stand for a whole row, so that versions of a key are compared without moving them.

    Which columns are NULL is part of it. Two versions of one key agree by chance once in 10^38 times.
    """
    missing = F.array(*[F.col(c).isNull() for c in columns])
    forwards, backwards = F.xxhash64(F.struct(*columns), missing), F.xxhash64(missing, F.struct(*reversed(columns)))
    return F.struct(forwards.alias("a"), backwards.alias("b"))


def apply_delivery(rows: DataFrame, folder: str, number: int, keys: Sequence[str] = UNIT_KEY) -> bool:
    """Adds delivery ``number`` (1, 2, ... in order) to the history in ``folder``; false if it is there already.

    ``rows`` is a full extract with at most one row for each key, and no key is NULL. A row that equals the one of the
    delivery before in every column, NULL for NULL, leaves no trace.
    """
    spark = rows.sparkSession
    if was_written(spark, f"{folder}/ended/delivery={number}"):
        return False
    if number > 1 and not was_written(spark, f"{folder}/ended/delivery={number - 1}"):
        raise ValueError(f"delivery {number - 1} comes before delivery {number}")
    if number == 1:
        rows.withColumn("started_by", F.lit(ADDED)).write.mode("overwrite").parquet(f"{folder}/started/delivery=1")
        _ended(spark, folder, rows.schema, keys, 1).drop("last_delivery").write.mode("overwrite").parquet(
            f"{folder}/ended/delivery=1"
        )
        return True
    content = _content(rows.columns)
    old = _started(spark, folder, rows.schema, number).select(*keys, "first_delivery", content.alias("_old"))
    old = old.join(_ended(spark, folder, rows.schema, keys, number), [*keys, "first_delivery"], "left_anti")
    new = rows.select(*keys, content.alias("_new"))
    changes = old.join(new, list(keys), "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    changes = changes.select(
        *keys,
        "first_delivery",
        F.when(F.col("_old").isNull(), ADDED).when(F.col("_new").isNotNull(), CHANGED).alias("started_by"),
        F.when(F.col("_new").isNull(), WITHDRAWN).when(F.col("_old").isNotNull(), CHANGED).alias("ended_by"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        started = changes.where("started_by is not null").select(*keys, "started_by")
        candidates, _ = split_by_keys(rows, keys, started.select(key_hash(keys)))
        started = candidates.join(started, list(keys)).select(*rows.columns, "started_by")
        started.write.mode("overwrite").parquet(f"{folder}/started/delivery={number}")
        ended = changes.where("ended_by is not null").select(*keys, "first_delivery", "ended_by")
        ended.write.mode("overwrite").parquet(f"{folder}/ended/delivery={number}")
    finally:
        changes.unpersist()
    return True


def read_history(spark: SparkSession, folder: str, row: StructType, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Every version of every row over the finished deliveries.

    Adds to the columns of ``row``: ``first_delivery`` and ``last_delivery`` (NULL while the version is current),
    ``started_by`` (``added`` or ``changed``) and ``ended_by`` (``changed``, ``withdrawn`` or NULL).
    """
    number = 1
    while was_written(spark, f"{folder}/ended/delivery={number}"):
        number += 1
    started, ended = _started(spark, folder, row, number), _ended(spark, folder, row, keys, number)
    version = [*keys, "first_delivery"]
    candidates, current = split_by_keys(started, version, ended.select(key_hash(version)))
    names = [*row.names, "first_delivery", "last_delivery", "started_by", "ended_by"]
    current = current.withColumns({"last_delivery": F.lit(None).cast("int"), "ended_by": F.lit(None).cast("string")})
    return candidates.join(ended, version, "left").select(*names).union(current.select(*names))
