"""Mix sources of documents to target weights by systematic sampling.

Each source gets a target number of words. Its documents stand in a fixed order, small ones first,
and each expects ``target / source size`` copies. A running sum of the expected copies starts at
one pseudo-random offset per source, and a document is taken once for every integer that the sum
passes on it. So each stretch of the order is taken in proportion, and the words taken come close
to the target whatever the sizes. In a small source a single long document can still tip the balance;
so of a few evenly spaced offsets the one is used whose words come nearest to the target.

The running sum never needs a source's documents together: they are counted per stratum (a size
class and a hash slot), the counts are summed over the few thousand strata of a source, and each
stratum ranks its own documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import stored, without, word_count

SLOTS = 128
CLASSES_PER_DOUBLING = 8
OFFSETS = 16

ADDED = ("size", "source_size", "target", "copies", "taken")


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Share out all words among sources by weight, none above ``max_repeats`` times its size.

    ``sources`` has one row per source: ``source``, ``source_size``, ``weight`` (above 0). Adds
    ``target``. What a full source can't take is shared by weight among the others. The level that
    each unit of weight gets is the largest of those found when the k fullest sources are set
    aside, for every k.
    """
    fullest_first = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    aside = F.coalesce(F.sum(cap).over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    return (
        sources.withColumn("_level", (F.sum("source_size").over(everything) - aside) / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(cap, F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give sources ``weights`` in turn, by code point of the name, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", choice)


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: float = 3.0, seed: int = 1
) -> DataFrame:
    """Every document with the number of copies that the mix takes.

    ``documents`` needs ``doc_id``, ``source`` and ``text``, or ``size`` in place of ``text``.
    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the source), ``copies`` and
    ``taken`` (words taken); input columns of these names are replaced. The same rows and seed give
    the same mix. A NULL source is a source of its own; NULL or empty texts have size 0 and add no
    words; repeated rows are documents of their own; an empty table gives an empty table.
    """
    size = word_count(F.col("text")) if "text" in documents.columns else F.coalesce("size", F.lit(0)).cast("long")
    rows = documents.select(
        F.struct(*without(documents, *ADDED)).alias("row"),
        F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source")).alias("part"),
        size.alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"),
    )
    rows = stored(rows, "sizes").withColumn("grade", F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_DOUBLING).cast("int"))

    strata = rows.groupBy("part", "grade", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = strata.groupBy("part").agg(F.sum("words").alias("source_size"))
    sources = sources.withColumn("source", F.when(F.col("part") != "-", F.substring("part", 2, 1 << 30)))
    targets = source_targets(cycled_weights(sources, weights), max_repeats).select("part", "source_size", "target")
    earlier = Window.partitionBy("part").orderBy("grade", "slot").rowsBetween(Window.unboundedPreceding, -1)
    strata = (
        strata.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets, "part")
        .select("part", "grade", "slot", "before", "source_size", "target")
    )

    stratum = Window.partitionBy("part", "grade", "slot").orderBy("size", "row.doc_id")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("before") + F.col("place")

    def copies(offset: Column) -> Column:
        crossed = F.floor(share * rank + offset) - F.floor(share * (rank - 1) + offset)
        return F.least(crossed, F.lit(int(max_repeats))).cast("long")

    def place_in(known: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(stratum)).join(known, ["part", "grade", "slot"])

    placed = place_in(strata)
    start = F.pmod(F.xxhash64("part", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    offsets = [(start + i / OFFSETS) % 1 for i in range(OFFSETS)]
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.sum(copies(u) * F.col("size")) - F.first("target")), F.first(u)) for u in offsets])
    )
    chosen = placed.groupBy("part").agg(nearest.alias("nearest")).select("part", F.col("nearest.col2").alias("offset"))
    return (
        place_in(strata.join(chosen, "part"))
        .withColumn("copies", copies(F.col("offset")))
        .select("row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says, without the columns of the mix."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    kept = without(mixed, *ADDED)
    return mixed.where("copies > 0").select(*kept, times).select(*kept)
