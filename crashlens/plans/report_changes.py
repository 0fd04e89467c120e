"""What a new delivery of the crash tables changes in the report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import distinct_rows
from crashlens.plans.report import report_plans
from crashlens.schema import REQUIRED_COLUMNS, UNIT_KEY
from crashlens.sources.catalog import CrashTables
from crashlens.sources.sinks import stage_table

ENTRY = ("analysis", "label", "second_label")


def report_entries(tables: CrashTables) -> DataFrame:
    """All result rows of the ten analyses in one form: ``analysis``, ``label``, ``second_label`` and ``value``.

    An analysis that returns one number has no label; one that returns two labels has no value.
    """
    units = distinct_rows(tables.units, UNIT_KEY).select(*REQUIRED_COLUMNS["units"])
    if folder := units.sparkSession.sparkContext.getCheckpointDir():
        # The analyses read few columns each, so a columnar copy is smaller and faster to read than a checkpoint.
        units, _ = stage_table(units, folder)
    entries = None
    for name, (build, _) in report_plans(replace(tables, units=units), units_distinct=True).items():
        result = build()
        columns = result.columns
        labels = [c for c in columns if c != columns[-1] or dict(result.dtypes)[c] == "string"]
        missing = [F.lit(None).cast("string")] * (2 - len(labels))
        value = F.lit(None) if len(labels) == len(columns) else F.col(columns[-1])
        values = [F.lit(name), *[F.col(c).cast("string") for c in labels], *missing, value.cast("long")]
        part = result.select(*[v.alias(c) for v, c in zip(values, (*ENTRY, "value"), strict=True)])
        entries = part if entries is None else entries.union(part)
    return entries


def report_changes(old: CrashTables, new: CrashTables) -> DataFrame:
    """Report entries that only one of two deliveries has, or whose values differ.

    ``change`` is ``new``, ``gone`` or ``changed``; ``old_value`` and ``new_value`` are NULL where the entry is absent.
    Equal deliveries give no rows.
    """
    before = report_entries(old).select(F.struct(*ENTRY).alias("_a"), F.col("value").alias("old_value"))
    after = report_entries(new).select(F.struct(*ENTRY).alias("_b"), F.col("value").alias("new_value"))
    change = F.when(F.col("_a").isNull(), "new").when(F.col("_b").isNull(), "gone")
    change = change.when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    return (
        before.join(after, F.col("_a") == F.col("_b"), "full")
        .select(F.coalesce("_a", "_b").alias("_entry"), change.alias("change"), "old_value", "new_value")
        .where("change is not null")
        .select("_entry.*", "change", "old_value", "new_value")
    )
