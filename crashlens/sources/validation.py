"""Checks that every column the analyses read is present before a report starts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from crashlens.schema import REQUIRED_COLUMNS

VALIDATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("found_type", StringType(), True),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when a table lacks a column an analysis reads."""


def column_checks(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, bool, str | None]]:
    """(table, column, present, type as read) for every required column; names match ignoring case."""
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        fields = {f.name.lower(): f for f in tables[table].schema.fields}
        for column in required:
            f = fields.get(column.lower())
            rows.append((table, column, f is not None, f.dataType.simpleString() if f else None))
    return rows


def validate_input_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per required (table, column). Only table schemas are read, never their rows."""
    return spark.createDataFrame(column_checks(tables), VALIDATION_SCHEMA)


def require_input_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raises :class:`MissingColumnsError` naming every missing required column."""
    missing = [f"{t}.{c}" for t, c, present, _ in column_checks(tables) if not present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
