"""Named crash tables: a logical name resolves to a path and a file format.

The catalog is a plain mapping, so it can come from any configuration system. Tables are read
with Spark's own sources; Parquet and ORC get column pruning, pushed filters and vectorised
scans. CSV is read with a header and columns bound by name, as text, and the known key, count,
number and time columns are then typed by name (a value that does not parse becomes NULL), so
ZIP codes keep their leading zeros and sentinels stay text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import TABLE_FILES
from crashlens.sources.conversion import typed_columns

# Formats whose scans parse whole rows: no column pruning, no pushed filters.
ROW_FORMATS = {"csv", "json", "text"}


@dataclass(frozen=True)
class TableSource:
    """Where one table lives and how to read it."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class TableCatalog:
    """Resolves logical table names (``Units``, ``Primary_Person``, ...) to DataFrames."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, TableSource]):
        self.spark = spark
        self.sources = dict(sources)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> TableCatalog:
        """The six extracts stored as ``<folder>/<stem>.<fmt>``, e.g. ``units.parquet``."""
        sources = {
            name: TableSource(f"{folder.rstrip('/')}/{stem}.{fmt}", fmt, _default_options(fmt))
            for name, stem in TABLE_FILES.items()
        }
        return cls(spark, sources)

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping[str, Mapping]) -> TableCatalog:
        """From ``{name: {"Path": ..., "Format": ..., "Options": {...}}}``, the shape of a parsed config file.

        ``Options`` are reader options, such as ``{"inferSchema": "true"}``, and may be left out.
        """
        sources = {}
        for name, spec in config.items():
            fmt = spec.get("Format", "parquet")
            sources[name] = TableSource(spec["Path"], fmt, dict(spec.get("Options", {})))
        return cls(spark, sources)

    def load(self, name: str) -> DataFrame:
        """Reads the table named ``name`` in full. An unknown name raises ``KeyError``."""
        if name not in self.sources:
            raise KeyError(f"no table named {name!r}; known: {sorted(self.sources)}")
        src = self.sources[name]
        options = {**_default_options(src.format), **dict(src.options)}
        df = self.spark.read.format(src.format).options(**options).load(src.path)
        if src.format == "csv" and str(options.get("inferSchema", "false")).lower() != "true":
            # Text columns stay text; known key, count, number and time columns are typed by name.
            casts, _ = typed_columns(df)
            df = df.select(*casts)
        return df

    def names(self) -> list[str]:
        return list(self.sources)

    def crash_tables(self) -> CrashTables:
        names = ("Units", "Primary_Person", "Charges", "Damages")
        return CrashTables(
            units=self.load("Units"),
            person=self.load("Primary_Person"),
            charges=self.load("Charges"),
            damages=self.load("Damages"),
            row_oriented=any(self.sources[n].format in ROW_FORMATS for n in names),
        )


@dataclass
class CrashTables:
    """The four tables the road-safety analyses read, each loaded once; a single analysis needs only some.

    ``row_oriented`` marks sources that every scan must parse in full (CSV, JSON, text), which
    the report then stages once as narrow Parquet copies.
    """

    units: DataFrame | None = None
    person: DataFrame | None = None
    charges: DataFrame | None = None
    damages: DataFrame | None = None
    row_oriented: bool = False


def _default_options(fmt: str) -> dict[str, str]:
    if fmt == "csv":
        # Text stays text: no type inference, quotes escaped by doubling, spaces kept.
        return {"header": "true", "inferSchema": "false", "escape": '"'}
    return {}


def scan_named_tables(catalog: TableCatalog, names: list[str] | None = None) -> DataFrame:
    """One row per logical name: rows read (repeats included) and number of columns.

    Each table is counted by its own aggregate job; the per-table results are unioned into one
    small table.
    """
    names = names if names is not None else catalog.names()
    parts = []
    for name in names:
        df = catalog.load(name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
