"""Estimates with stated error bounds that avoid exact distinct counts.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a 1% relative
standard deviation: sketches merge map-side and each task ships one fixed-size sketch per group,
so the cost does not grow with the number of distinct values. The bound the estimates promise
is 5%, five standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import distinct_keys, most_frequent_values

# Relative standard deviation of the HyperLogLog++ sketches.
SKETCH_RSD = 0.01


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_distinct_crashes(units: DataFrame) -> DataFrame:
    return approx_distinct(units, "CRASH_ID", "crashes_estimate")


def approx_distinct_vins(units: DataFrame) -> DataFrame:
    return approx_distinct(units, "VIN", "vins_estimate")


def approx_alcohol_zip_crashes(units: DataFrame, person: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per driver ZIP, estimated distinct alcohol-related crashes.

    Whether a person row joins some alcohol-related unit does not depend on how often unit rows
    repeat, so the set of ZIP codes is exact without deduplicating units. The sketch keeps small sets
    as they are, so ZIP codes with few crashes are counted almost exactly.
    """
    unit_keys = distinct_keys(units, where=p.mentions_alcohol())
    rows = (
        person.filter(F.col("DRVR_ZIP").isNotNull())
        .select(*schema.UNIT_KEY, "DRVR_ZIP")
        .distinct()
        .join(unit_keys, list(schema.UNIT_KEY), "left_semi")
    )
    return rows.groupBy("DRVR_ZIP").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CRASH_ID", log2_registers)).cast("double").alias("alcohol_crashes_estimate")
    )


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a whole row, NULL positions included.

    Spark's hashes skip NULL inputs, so a mask of which columns are NULL is hashed too; two rows
    differing only in where their NULLs sit get different fingerprints. Distinct rows share a
    128-bit fingerprint with probability about n^2 / 2^129 for n rows.
    """
    cols = [F.col(c) for c in df.columns]
    mask = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [
        F.xxhash64(mask, *cols).alias("_fp1"),
        F.xxhash64(F.lit("second"), mask, *reversed(cols)).alias("_fp2"),
    ]


def approx_top_plate_states(units: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` commonest non-numeric plate states, counting rows distinct by fingerprint.

    Exact copies are collapsed on a 128-bit row fingerprint instead of on every column, so the
    deduplication shuffle moves two longs and the code per row instead of the whole row.
    """
    fingerprinted = units.filter(p.is_not_numeric_code("VEH_LIC_STATE_ID")).select(
        "VEH_LIC_STATE_ID", *row_fingerprint(units)
    )
    distinct = fingerprinted.distinct()
    top = most_frequent_values(distinct, "VEH_LIC_STATE_ID", n, "unit_count")
    return top.select("VEH_LIC_STATE_ID", F.col("unit_count").cast("double").alias("unit_count_estimate"))
