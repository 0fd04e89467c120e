"""Keeping analyses current while extract files keep arriving (Structured Streaming).

Every job reads a folder of extract files as a file stream and keeps its progress in a
checkpoint folder, so a restart resumes from the last committed micro-batch: no file is lost
or read twice. Sinks are exactly-once too:

* deduplicating jobs collapse copies inside each micro-batch (map-side, so a hot row never
  lands whole in one task), drop the rows that earlier batches landed and store the rest in a
  folder of their own, by batch id;
* aggregating jobs over one stream run in update mode; each micro-batch writes the changed
  groups with their current values into its own ``batch=<id>`` folder, replacing that folder
  when a batch is replayed after a failure. The current result is the latest value of every
  group, read back with one aggregation (:func:`latest_values`);
* jobs that join a stream with full tables count each micro-batch per key first, join those
  counts and store the batch's result as a delta under its batch id (:func:`write_batch_deltas`);
  the current result sums the deltas (:func:`summed_deltas`).

Jobs run with ``trigger(availableNow=True)``: each call processes every file present, then
returns. Scheduling the call keeps results current; ``processingTime`` triggers work the same
way for an always-on deployment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens import schema
from crashlens.functions import predicates as p
from crashlens.operators import distinct_in_full, distinct_rows, joined_count_per_group, keyed_counts, top_k
from crashlens.operators.candidates import key_hash, split_by_keys
from crashlens.plans import analyses
from crashlens.sources.sinks import path_exists


def file_stream(spark: SparkSession, folder: str, fmt: str = "parquet", schema_: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of every file that lands in ``folder``.

    Without an explicit schema, the schema is taken from the files already there; every public
    stream job accepts ``source_schema`` for folders that may still be empty when it starts.
    """
    if schema_ is None:
        schema_ = spark.read.format(fmt).load(folder).schema
    reader = spark.readStream.format(fmt).schema(schema_)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_new_distinct_rows(stream: DataFrame, sink: str, checkpoint: str, keys: Sequence[str] = schema.UNIT_KEY) -> None:
    """Appends each row the first time a row equal to it in every column arrives.

    New rows are stored by batch id. No row is held in streaming state, and a batch that is replayed after a failure
    sees the same earlier batches and replaces its own folder.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        earlier = _landed(batch.sparkSession, sink, stream.schema).where(F.col("batch") < batch_id).drop("batch")
        unseen_rows(batch, earlier, keys).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(land), checkpoint)


def unseen_rows(batch: DataFrame, earlier: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows of ``batch`` that ``earlier`` does not hold; NULL equals NULL.

    A row has copies only where its ``keys`` occur again, in either table. So keys are counted first, and only rows
    with such keys are compared in full.
    """
    row = F.struct(*[F.col(c) for c in batch.columns])
    arrived = batch.select(key_hash(keys).alias("_hash"), F.lit(1).alias("_new"))
    known = earlier.select(key_hash(keys).alias("_hash"), F.lit(0).alias("_new"))
    counts = arrived.union(known).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"), F.max("_new").alias("_new"))
    again = counts.where("_rows > 1 and _new = 1").select("_hash")
    possible, single = split_by_keys(batch, keys, again)
    seen = split_by_keys(earlier, keys, again)[0].select(row.alias("_seen"))
    new = distinct_in_full(possible).select(row.alias("_row")).join(seen, F.col("_row") == F.col("_seen"), "left_anti")
    return single.union(new.select("_row.*"))


def _landed(spark: SparkSession, sink: str, schema_: StructType) -> DataFrame:
    """The rows stored by batch id, with the id as column ``batch``; no rows before the first batch."""
    with_batch = StructType([*schema_.fields]).add("batch", "long")
    if not path_exists(spark, sink):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(sink)


def write_updates(aggregated: DataFrame, sink: str, checkpoint: str) -> None:
    """Runs an update-mode aggregation, storing each micro-batch's changed groups by batch id."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _run(aggregated.writeStream.outputMode("update").foreachBatch(store), checkpoint)


def write_batch_deltas(stream: DataFrame, per_batch, sink: str, checkpoint: str) -> None:
    """Stores ``per_batch(batch)`` - a small aggregate of each micro-batch - under its batch id.

    The aggregate is computed with ordinary batch operators, so rows are counted per key
    map-side before any shuffle or join; a replayed batch replaces its own folder.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(store), checkpoint)


def summed_deltas(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str],
                  value_schema: StructType) -> DataFrame:
    """Every group's values summed over all stored micro-batch deltas."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], value_schema)
    deltas = spark.read.parquet(sink)
    return deltas.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def latest_values(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str],
                  value_schema: StructType) -> DataFrame:
    """The current value of every group: its row from the latest micro-batch that changed it."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], value_schema)
    updates = spark.read.parquet(sink)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_sink(spark: SparkSession, sink: str, schema_: StructType) -> DataFrame:
    """The distinct rows landed so far, or no rows before the first batch."""
    return _landed(spark, sink, schema_).drop("batch")


def two_wheeler_count_stream(spark: SparkSession, units_folder: str, sink: str, checkpoint: str,
                             source_schema: StructType | None = None) -> DataFrame:
    """Distinct motorcycle unit rows over every arrived file, counted from the sink."""
    units = file_stream(spark, units_folder, schema_=source_schema)
    motorcycles = units.filter(F.col("VEH_BODY_STYL_ID").isin(*schema.TWO_WHEELER_STYLES))
    append_new_distinct_rows(motorcycles, sink, checkpoint)
    return read_sink(spark, sink, units.schema).agg(
        F.count(F.lit(1)).cast("bigint").alias("Number_of_Crashed_TwoWheelers")
    )


def distinct_units_stream(spark: SparkSession, units_folder: str, sink: str, checkpoint: str,
                          source_schema: StructType | None = None) -> DataFrame:
    """The deduplicated units table, grown by the new distinct rows of each arrived file."""
    units = file_stream(spark, units_folder, schema_=source_schema)
    append_new_distinct_rows(units, sink, checkpoint)
    return read_sink(spark, sink, units.schema)


def male_fatality_crashes_stream(spark: SparkSession, person_folder: str, sink: str, checkpoint: str,
                                 threshold: int = 2, source_schema: StructType | None = None) -> DataFrame:
    """Crashes with more than ``threshold`` killed males, kept current as person files arrive.

    Counts only grow, so only crashes above the threshold are ever written.
    """
    person = file_stream(spark, person_folder, schema_=source_schema)
    counts = (
        person.filter(p.is_killed_male())
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("Number_of_Males_Killed"))
        .filter(F.col("Number_of_Males_Killed") > threshold)
    )
    write_updates(counts, sink, checkpoint)
    return latest_values(spark, sink, ["CRASH_ID"], ["Number_of_Males_Killed"],
                         StructType([person.schema["CRASH_ID"]]).add("Number_of_Males_Killed", "long"))


def non_female_by_state_stream(spark: SparkSession, person_folder: str, sink: str, checkpoint: str,
                               source_schema: StructType | None = None) -> DataFrame:
    """Licence states ranked by non-female persons, kept current as person files arrive."""
    person = file_stream(spark, person_folder, schema_=source_schema)
    counts = (
        person.filter((F.col("PRSN_GNDR_ID") != schema.FEMALE) & p.is_named_state())
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("Number_of_Accidents_No_Females"))
    )
    write_updates(counts, sink, checkpoint)
    current = latest_values(
        spark, sink, ["DRVR_LIC_STATE_ID"], ["Number_of_Accidents_No_Females"],
        StructType().add("DRVR_LIC_STATE_ID", "string").add("Number_of_Accidents_No_Females", "long"),
    )
    return current.orderBy(F.col("Number_of_Accidents_No_Females").desc(), F.col("DRVR_LIC_STATE_ID").asc_nulls_last())


def alcohol_zip_counts_stream(spark: SparkSession, person_folder: str, units: DataFrame, sink: str,
                              checkpoint: str, source_schema: StructType | None = None) -> DataFrame:
    """Alcohol-related joined rows and distinct crashes per driver ZIP as person files arrive.

    ``units`` is read in full; its distinct alcohol-related rows are counted per unit key once
    and held for the joins. Each micro-batch of person rows is counted per (unit key, ZIP)
    before it is joined, so repeated or hot keys reach the join as one row, and the batch's
    joined rows per (ZIP, crash) are stored as a delta. The result sums the deltas per
    (ZIP, crash) and folds them per ZIP.
    """
    unit_counts = keyed_counts(distinct_rows(units, schema.UNIT_KEY), "_nu", where=p.mentions_alcohol()).persist()

    def per_batch(batch: DataFrame) -> DataFrame:
        pc = keyed_counts(batch, "_np", by=["DRVR_ZIP"], where=F.col("DRVR_ZIP").isNotNull())
        return joined_count_per_group([pc, unit_counts], ["_np", "_nu"], ["DRVR_ZIP", "CRASH_ID"], "rows")

    try:
        write_batch_deltas(file_stream(spark, person_folder, schema_=source_schema), per_batch, sink, checkpoint)
    finally:
        unit_counts.unpersist()
    pairs = summed_deltas(
        spark, sink, ["DRVR_ZIP", "CRASH_ID"], ["rows"],
        StructType().add("DRVR_ZIP", "string").add("CRASH_ID", "long").add("rows", "long"),
    )
    return pairs.groupBy("DRVR_ZIP").agg(
        F.sum("rows").cast("bigint").alias("Number_of_Alcohol_Crashes"),
        F.count(F.lit(1)).cast("bigint").alias("alcohol_crashes"),
    )


def speeding_makes_stream(spark: SparkSession, charges_folder: str, person: DataFrame, units: DataFrame,
                          sink: str, checkpoint: str, k: int = 5, source_schema: StructType | None = None) -> DataFrame:
    """Top speeding makes, kept current as charge files arrive against full person and unit tables.

    The colour and plate-state lists come from the units alone, so they are fixed while charges
    stream. Units and persons are reduced once to counts per unit key (and make) and held for
    the joins. Each micro-batch of charges is counted per unit key before it is joined, and its
    speeding offences per make are stored as a delta; the result sums the deltas.
    """
    profile = analyses.unit_profile(units)
    states = analyses.top_listed(profile, "VEH_LIC_STATE_ID", "_nu", 25, p.is_numeric_code("VEH_LIC_STATE_ID"))
    colours = analyses.top_listed(profile, "VEH_COLOR_ID", "_nu", 10, p.is_unlisted_colour())
    unit_counts = analyses.units_in_lists(profile, states, colours).persist()
    person_counts = keyed_counts(person, "_np", where=p.has_valid_licence()).persist()

    def per_batch(batch: DataFrame) -> DataFrame:
        sc = keyed_counts(batch, "_nc", where=p.is_speeding())
        return joined_count_per_group(
            [sc, person_counts, unit_counts],
            ["_nc", "_np", "_nu"],
            ["VEH_MAKE_ID"],
            "Number_of_Speeding_Offences",
            counted=F.col("VEH_MAKE_ID").isNotNull(),
        )

    try:
        write_batch_deltas(file_stream(spark, charges_folder, schema_=source_schema), per_batch, sink, checkpoint)
    finally:
        unit_counts.unpersist()
        person_counts.unpersist()
    current = summed_deltas(
        spark, sink, ["VEH_MAKE_ID"], ["Number_of_Speeding_Offences"],
        StructType().add("VEH_MAKE_ID", "string").add("Number_of_Speeding_Offences", "long"),
    )
    return top_k(current, "Number_of_Speeding_Offences", ["VEH_MAKE_ID"], k)
