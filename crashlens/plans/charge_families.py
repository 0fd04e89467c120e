"""Free-text charges grouped by what they say, whatever their case, numbers and small misspellings.

A text is reduced to its letters, and these to the set of all stretches of three characters. Texts are alike when
their sets overlap by four fifths. Two such sets always share two of the rarest stretches of each, so only texts that
meet under a pair of rare stretches are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_groups, join_per_key
from crashlens.operators.ranking import materialize

PART_LENGTH = 3
# More than the number of stretches that letters and spaces can form, so a pair of places fits into one number.
PLACES = 1 << 15


def letters_only(text: Column) -> Column:
    """Upper-case letters of a text, with one space for everything else between them."""
    upper = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.btrim(F.regexp_replace(upper, "[^A-Z]+", " "))


def _parts(form: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(form) - PART_LENGTH + 1, F.lit(1)))
    return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.substring(form, i, F.lit(PART_LENGTH)))))


def _ranked(sets: DataFrame) -> DataFrame:
    """Each set's parts as numbers, the rarest part of all sets first: ``id``, ``places`` and their number ``n``."""
    single = sets.select("id", F.explode("parts").alias("part"))
    # One row for each stretch of three letters and spaces: fewer than 21,000.
    rarity = single.groupBy("part").agg(F.count("*").alias("n"))
    rarity = rarity.select("part", F.row_number().over(Window.orderBy("n", "part")).alias("place"))
    ranked = single.join(F.broadcast(rarity), "part").groupBy("id").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return ranked.withColumn("n", F.size("places"))


def _posted(ranked: DataFrame) -> DataFrame:
    """Sets under every pair of their rarest parts.

    Alike sets of n parts share at least n - n/5 of them, so two among the rarest n/5 + 2 of each. Sets of
    fewer than four parts are like no other set.
    """
    rare = F.slice("places", 1, F.floor(F.col("n") / 5).cast("int") + 2).alias("rare")
    pairs = F.transform(
        "rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: x * PLACES + y)
    )
    return ranked.where("n > 3").select("id", "n", rare).select(F.explode(F.flatten(pairs)).alias("key"), "id", "n")


def _confirmed(met: DataFrame, ranked: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that share 80% of all their parts."""
    close = 5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b")
    pairs = met.where((F.col("a") != F.col("b")) & close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    sides = [ranked.select(F.col("id").alias(side), F.col("places").alias(f"places_{side}")) for side in ("a", "b")]
    shared = F.size(F.array_intersect("places_a", "places_b"))
    every = F.size("places_a") + F.size("places_b") - shared
    return pairs.distinct().join(sides[0], "a").join(sides[1], "b").where(5 * shared >= 4 * every).select("a", "b")


def _alike(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between alike sets (``id``, ``parts``) that connect all sets which likeness connects.

    Sets that meet are first compared with the smallest of their meeting only. That joins most of a large family, and
    afterwards only sets of different groups are compared with each other.
    """
    ranked = materialize(_ranked(sets))
    posted = materialize(_posted(ranked))
    first = posted.groupBy("key").agg(F.min(F.struct("n", "id")).alias("first"), F.count("*").alias("size"))
    first = first.select("key", F.col("first.id").alias("b"), F.col("first.n").alias("n_b"), "size")
    met = join_per_key(posted.toDF("key", "a", "n_a"), first, "key", "size", posted.count())
    links = materialize(_confirmed(met, ranked))

    groups = connected_groups(links).toDF("id", "group")
    posted = posted.join(groups, "id", "left").select("key", "id", "n", F.coalesce("group", "id").alias("group"))
    mixed = posted.groupBy("key").agg((F.min("group") < F.max("group")).alias("mixed")).where("mixed").select("key")
    posted = posted.join(mixed, "key", "left_semi")
    met = posted.toDF("key", "a", "n_a", "group_a").join(posted.toDF("key", "b", "n_b", "group_b"), "key").where("group_a < group_b")
    return links.union(_confirmed(met, ranked))


def charge_text_families(charges: DataFrame) -> DataFrame:
    """One row per different charge text: its family, its rows and those of the whole family.

    Likeness chains: texts connected through alike ones are one family, named by its commonest form (ties: the first
    by code point). NULL and texts without a letter are left out. Only the different forms are compared, however many
    rows have them.
    """
    texts = charges.groupBy("CHARGE").agg(F.count("*").alias("charge_rows")).withColumn("form", letters_only(F.col("CHARGE")))
    texts = texts.where("form != ''")
    forms = texts.groupBy("form").agg(F.sum("charge_rows").alias("rows")).withColumn("parts", _parts(F.col("form")))
    # Forms with the same parts are alike, so they enter the comparison as one set.
    forms = materialize(forms.withColumn("id", F.md5(F.array_join("parts", "|").cast("binary"))))
    groups = connected_groups(_alike(forms.select("id", "parts").dropDuplicates(["id"])))
    families = forms.join(groups.withColumnRenamed("item", "id"), "id", "left").select(
        "form", "rows", F.coalesce("smallest", "id").alias("group")
    )
    first = F.min(F.struct((-F.col("rows")).alias("order"), "form"))["form"]
    names = families.groupBy("group").agg(first.alias("family"), F.sum("rows").alias("family_rows"))
    named = families.join(names, "group").select("form", "family", "family_rows")
    return texts.join(named, "form").select("CHARGE", "family", "charge_rows", "family_rows")
