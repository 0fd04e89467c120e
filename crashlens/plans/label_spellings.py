"""One spelling for each label, so that exact label tests miss no row.

Extracts carry labels in several spellings that differ in case or white space, such as ``MOTORCYCLE`` with a space at
the end. Each is replaced by the commonest spelling of its label in the column.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.operators.ranking import materialize

LABEL_SUFFIX = "_ID"
TEXT_COLUMNS = ("CHARGE", "DAMAGED_PROPERTY")
WHITE_SPACE = " \t\r\n"
# Replacements of a column are sent to every task when they are no larger than this; otherwise the join shuffles.
BROADCAST_BYTES = 16 << 20


def label_columns(table: DataFrame) -> list[str]:
    """Text columns that hold labels, by their name."""
    return [
        f.name for f in table.schema
        if isinstance(f.dataType, StringType) and (f.name in TEXT_COLUMNS or f.name.endswith(LABEL_SUFFIX))
    ]


def _label(value: Column) -> Column:
    """What all spellings of a label have in common."""
    upper = F.translate(value, string.ascii_lowercase, string.ascii_uppercase)
    return F.btrim(F.regexp_replace(upper, f"[{WHITE_SPACE}]+", " "))


def spelling_changes(table: DataFrame) -> DataFrame:
    """The values to replace: ``column_name``, ``found_value``, ``used_value`` and the rows that hold them."""
    columns = label_columns(table)
    if not columns:
        return table.sparkSession.createDataFrame(
            [], "column_name string, found_value string, used_value string, row_count long"
        )
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("found_value")) for c in columns]))
    values = table.select(cells).where("found_value is not null").groupBy("column_name", "found_value")
    values = values.agg(F.count("*").alias("row_count")).withColumn("_label", _label(F.col("found_value")))
    commonest = F.min(F.struct((-F.col("row_count")).alias("order"), "found_value"))["found_value"]
    several = values.groupBy("column_name", "_label").agg(commonest.alias("used_value"), F.count("*").alias("_n")).where("_n > 1")
    changed = values.join(several, ["column_name", "_label"]).where("found_value != used_value")
    return changed.select("column_name", "found_value", "used_value", "row_count")


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with all values of ``changes`` replaced; rows and columns stay as they are."""
    size = F.sum(F.octet_length("found_value") + F.octet_length("used_value")).alias("size")
    sizes = {r.column_name: r["size"] for r in changes.groupBy("column_name").agg(size).collect()}
    for name in [c for c in table.columns if c in sizes]:
        own = changes.where(F.col("column_name") == name).select(F.col("found_value").alias(name), F.col("used_value").alias("_used"))
        if sizes[name] <= BROADCAST_BYTES:
            own = F.broadcast(own)
        table = table.join(own, name, "left").withColumn(name, F.coalesce("_used", name)).drop("_used").select(*table.columns)
    return table


def unify_label_spellings(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Writes each table with unified spellings to ``<folder>/<name>.parquet``, replacing it, and returns what changed.

    Spellings belong to one label when they are equal without regard to the case of A-Z, outer white space and the length
    of inner white space. The commonest spelling is used (ties: the first by code point). NULL stays NULL.
    """
    found = None
    for name, table in tables.items():
        changes = materialize(spelling_changes(table))
        with_changes(table, changes).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}.parquet")
        changes = changes.select(F.lit(name).alias("table_name"), "*")
        found = changes if found is None else found.unionByName(changes)
    return found
