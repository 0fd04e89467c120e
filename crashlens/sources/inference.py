"""What type inference would make of raw text extracts, and the values that it would alter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crashlens.sources.conversion import CSV_READ_OPTIONS

NUMERIC_TYPES = ("int", "bigint", "double")
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
LEADING_ZERO = r"^[+-]?0+\d"


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of an extract holds a line break.

    Quotes come in pairs, also inside a field, so only a line that ends inside a field has an odd number of them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def infer_extract_types(spark: SparkSession, sources: Mapping[str, str], options: Mapping[str, str] | None = None) -> DataFrame:
    """Per column of each headed CSV extract: the type that Spark infers, and the values whose leading zeros it drops.

    ``sources`` maps table names to paths; ``options`` adds CSV reader options. Whole numbers beyond 64 bits and
    other numbers are ``double``. Files are split among tasks unless a field holds a line break, which ``multiLine``
    states beforehand. Spark also reads words such as ``NaN`` or ``5D`` as numbers; a column that holds
    one is reported as text.
    """
    given = {**CSV_READ_OPTIONS, **dict(options or {})}
    found = None
    for table, path in sources.items():
        reading = given if "multiLine" in given else {**given, "multiLine": str(fields_span_lines(spark, path)).lower()}
        inferred = spark.read.options(**{**reading, "inferSchema": "true"}).csv(path).schema
        columns = []
        for field in inferred:
            value = F.col(f"`{field.name}`")
            kind = "double" if isinstance(field.dataType, DecimalType) else field.dataType.simpleString()
            altered = F.count_if(value.rlike(LEADING_ZERO)) if kind in NUMERIC_TYPES else F.lit(0).cast("bigint")
            words = F.count_if(~value.rlike(DECIMAL_NUMBER)) if kind == "double" else F.lit(0).cast("bigint")
            columns.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.when(words > 0, "string").otherwise(kind).alias("inferred_type"),
                    F.when(words > 0, 0).otherwise(altered).alias("altered_values"),
                )
            )
        measured = spark.read.options(**reading).csv(path).agg(F.array(*columns).alias("columns"))
        part = measured.select(F.lit(table).alias("table_name"), F.inline("columns"))
        found = part if found is None else found.unionByName(part)
    return found
