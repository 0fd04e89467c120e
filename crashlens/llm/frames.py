"""Small helpers that the corpus operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: whatever stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` but those named, in any case: what an operator can add its own columns to."""
    taken = {name.lower() for name in names}
    return ["`" + c.replace("`", "``") + "`" for c in df.columns if c.lower() not in taken]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for intermediate tables, below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must have the setting,
    as its executors see no common folder otherwise.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back: later steps reuse them."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
