"""Data-quality checks run before the analyses rely on the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import distinct_rows, versions_per_key


def orphan_unit_keys(units: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Unit keys used by other tables that no units row carries, with their row counts.

    ``others`` maps a source name to its table. The keys of all tables are counted together in one aggregation, so
    no table is sorted or joined. A NULL key never matches, so such rows are reported as orphans.
    """
    keys = list(schema.UNIT_KEY)
    rows = units.dropna(subset=keys).select(*keys, F.lit(None).cast("int").alias("_source"))
    for place, df in enumerate(others.values()):
        rows = rows.union(df.select(*keys, F.lit(place).alias("_source")))
    counted = rows.groupBy(*keys).agg(
        F.count_if(F.col("_source").isNull()).alias("_units"),
        *[F.count_if(F.col("_source") == place).alias(f"_rows_{place}") for place in range(len(others))],
    )
    sources = [
        F.struct(F.lit(name).alias("source_table"), F.col(f"_rows_{place}").alias("row_count"))
        for place, name in enumerate(others)
    ]
    return (
        counted.where("_units = 0")
        .select(*keys, F.explode(F.array(*sources)).alias("_orphan"))
        .where("_orphan.row_count > 0")
        .select("_orphan.source_table", *keys, "_orphan.row_count")
    )


def conflicting_unit_copies(units: DataFrame) -> DataFrame:
    """Unit keys carrying two or more differing versions of the unit row."""
    return (
        versions_per_key(units, list(schema.UNIT_KEY))
        .filter(F.col("versions") >= 2)
        .select("CRASH_ID", "UNIT_NBR", F.col("versions").cast("bigint"), F.col("total_rows").cast("bigint"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact ``NA`` texts (text columns only) and distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and aggregated per pair first, so each
    column's distinct values are found by one shared shuffle of pre-combined pairs rather than
    one distinct aggregation per column.
    """
    text_columns = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.lit(c in text_columns).alias("is_text"),
                )
                for c in df.columns
            ]
        )
    ).alias("cell")
    pairs = (
        df.select(cells)
        .select("cell.*")
        .groupBy("column_name", "value", "is_text")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    zero = F.lit(0).cast("bigint")
    measured = pairs.groupBy("column_name").agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        F.sum(F.when(F.col("is_text") & (F.col("value") == schema.NOT_AVAILABLE), F.col("_n"))).alias("na_count"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets a row, also for an empty table; the list of names is the schema's.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(F.broadcast(measured), "column_name", "left").select(
        "column_name",
        *[
            F.coalesce(F.col(c), zero).cast("bigint").alias(c)
            for c in ("total_rows", "null_count", "na_count", "distinct_values")
        ],
    )


def filled_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each named table: all rows, non-NULL values and different non-NULL values."""
    found = None
    for name, df in tables.items():
        part = column_profile(df).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("total_rows").alias("row_count"),
            (F.col("total_rows") - F.col("null_count")).alias("filled_values"),
            "distinct_values",
        )
        found = part if found is None else found.unionByName(part)
    return found


def plate_state_codes(units: DataFrame, units_distinct: bool = False) -> DataFrame:
    """Every plate-state code of distinct units, whether it is numeric, and its unit rows."""
    u = units if units_distinct else distinct_rows(units, schema.UNIT_KEY)
    return (
        u.groupBy("VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("unit_count"))
        .select("VEH_LIC_STATE_ID", p.is_numeric_code("VEH_LIC_STATE_ID").alias("is_numeric"), "unit_count")
    )
