"""Percentiles kept current while person records arrive, without keeping the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.sources.sinks import path_exists
from crashlens.streaming.incremental import file_stream, write_batch_deltas

# Ranks are off by about 0.15 percentage points with sketches of this size, each some 30 kB.
SKETCH_SIZE = 2000
PERCENTILES = (50, 90, 99)


def alcohol_test_percentiles(spark: SparkSession, person_folder: str, sink: str, checkpoint: str,
                             source_schema: StructType | None = None) -> DataFrame:
    """Tests and the estimated percentiles of their results for each injury severity, as written (NULL is one).

    Each micro-batch leaves one quantile sketch per severity under its batch id. Sketches merge without regard to how
    rows were spread over files, and a replayed batch replaces its own. Rows without a number as result are no tests.
    """
    result = F.col("PRSN_BAC_TEST_RSLT")

    def per_batch(batch: DataFrame) -> DataFrame:
        tests = batch.where(result.isNotNull() & ~F.isnan(result))
        return tests.groupBy("PRSN_INJRY_SEV_ID").agg(
            F.count("*").alias("tests"), F.kll_sketch_agg_double(result, SKETCH_SIZE).alias("sketch")
        )

    write_batch_deltas(file_stream(spark, person_folder, schema_=source_schema), per_batch, sink, checkpoint)
    stored = "PRSN_INJRY_SEV_ID string, tests long, sketch binary"
    batches = spark.read.schema(stored).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], stored)
    merged = batches.groupBy("PRSN_INJRY_SEV_ID").agg(
        F.sum("tests").alias("tests"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    estimates = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES]
    return merged.select("PRSN_INJRY_SEV_ID", "tests", *estimates)
