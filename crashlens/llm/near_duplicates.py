"""Find near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its five-word shingles. Equal sets are one from the start. Each set gets a
signature of 64 coordinates, and is posted under its coordinate-value pairs. Two sets with a
similarity of 0.75 agree in 48 coordinates on average, and in 33 or more but for one pair in about
100,000. Agreement in 33 can only be where

- both sets have 33 values that others share at all: most documents end here;
- they share one of their rarest values, less 32: only this prefix is posted;
- they share both values of one of the 32 pairs of coordinates, as no more than 31 values differ. Sets with
  a very frequent value in their prefix are posted under such pairs instead of it.

Inside a posting list, agreeing sets are joined by a search that drops each set once it is reached, so
a group of thousands costs no more pairs than it has members. The groups found are candidates. Their
documents are compared again by full shingle sets, in blocks of bounded size, and only links confirmed
there count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import stored
from crashlens.llm.groups import smallest_reachable, whole_groups
from crashlens.llm.words import mixed, scan, slices

SHINGLE = 5
COORDINATES = 64
LEAST_AGREEING = 33
SIMILARITY = 0.75

#: Values of more sets than this are replaced by pairs of values in postings.
LIST_MEMBERS = 4096
#: Shingles of a candidate group that are compared at a time.
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one after the other, and where each text's begin (and the end).

    A text of fewer than five words is one shingle; a text without words has none.
    """
    w = scan(texts, fold_case=True)
    at, shingles = w.windows(SHINGLE)
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE))
    owner = np.concatenate([w.text_of_word()[at], short])
    shingles = np.concatenate([shingles, w.whole()[short]])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[new], shingles[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            first = bounds[:-1][some]
            keys = np.zeros((part.num_rows, COORDINATES), np.uint64)
            sets = np.zeros((2, part.num_rows), np.uint64)
            if len(some):
                for i, m in enumerate(_MULTIPLIERS):
                    keys[some, i] = mixed(np.minimum.reduceat(shingles * m, first) + np.uint64(i))
                sets[0, some] = np.bitwise_xor.reduceat(mixed(shingles), first)
                sets[1, some] = np.add.reduceat(mixed(shingles ^ _MULTIPLIERS[0]), first)
            flat = pa.array(keys.view(np.int64).ravel())
            offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * COORDINATES)
            columns = [
                part.column("doc_id"),
                pa.array(sizes),
                pa.array(sets[0].view(np.int64)),
                pa.array(sets[1].view(np.int64)),
                pa.ListArray.from_arrays(offsets, flat),
                pa.array([row.tobytes() for row in keys.astype(np.uint8)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])


def _agreeing(sketches: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    return others[(sketches[others] == sketches[one]).sum(1) >= LEAST_AGREEING]


def _reach(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Search through ``n`` members; ``linked(one, others)`` picks those linked to one. Each is reached once."""
    left = np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            one = queue.pop()
            found = linked(one, left)
            if len(found):
                yield one, found
                queue.extend(found.tolist())
                left = np.setdiff1d(left, found, assume_unique=True)


def _links(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (a, b)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the agreeing members of each posting list."""
    for table, bounds, _ in whole_groups(batches, "key"):
        docs = table["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        a, b = [], []
        for lo, hi in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            own, ids = sketches[lo:hi], docs[lo:hi]
            for one, found in _reach(hi - lo, lambda x, others, s=own: _agreeing(s, x, others)):
                a.append(np.full(len(found), ids[one]))
                b.append(ids[found])
        yield _links(a, b)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each block of candidates, by full shingle sets."""
    for table, bounds, _ in whole_groups(_with_sets(batches), "block"):
        for lo, hi in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            part = table.slice(lo, hi - lo).combine_chunks()
            ids = part["doc_id"].to_numpy()
            sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            sets = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])

            def similar(one: int, others: np.ndarray, s=sketches, sets=sets, sizes=sizes) -> np.ndarray:
                others = _agreeing(s, one, others)
                own = sets[one]
                shared = np.array([_shared(own, sets[i]) for i in others.tolist()], np.int64)
                return others[100 * shared >= 100 * SIMILARITY * (len(own) + sizes[others] - shared)]

            a, b = [], []
            for one, found in _reach(hi - lo, similar):
                a.append(np.full(len(found), ids[one]))
                b.append(ids[found])
            yield _links(a, b)


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """Number of common elements of two sorted sets."""
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return int((y[at] == x).sum()) if len(y) else 0


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts become shingle sets at once, so that a block is held in little memory."""
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = shingle_sets(part.column("text"))
            sets = [shingles[lo:hi].tobytes() for lo, hi in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
            columns = [part.column("block"), part.column("doc_id"), part.column("sketch"), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "doc_id", "sketch", "shingles"])


def _posted(sets: DataFrame) -> DataFrame:
    """Posting rows ``key``, ``doc_id``, ``sketch``: each set under the prefix of its rarest shared values.

    If the prefix has values of over ``LIST_MEMBERS`` sets, the set's pairs of shared values stand for them.
    """
    values = sets.select("doc_id", F.posexplode("keys").alias("place", "key"))
    shared = values.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    pair = "by_place[i].place % 2 = 0 AND by_place[i + 1].place = by_place[i].place + 1"
    pairs = f"""transform(
        filter(sequence(0, size(by_place) - 2), i -> {pair}), i -> xxhash64(by_place[i].key, by_place[i + 1].key)
    )"""
    rare = f"transform(filter(prefix, x -> x.n <= {LIST_MEMBERS}), x -> x.key)"
    return (
        values.join(shared, "key")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key", "place"))).alias("rarest"))
        .where(F.size("rarest") >= LEAST_AGREEING)
        .selectExpr(
            "doc_id",
            f"slice(rarest, 1, size(rarest) - {LEAST_AGREEING - 1}) prefix",
            "array_sort(transform(rarest, x -> struct(x.place, x.key))) by_place",
        )
        .selectExpr("doc_id", f"IF(size({rare}) = size(prefix), {rare}, concat({rare}, {pairs})) posted")
        .join(sets.select("doc_id", "sketch"), "doc_id")
        # never empty; a plain explode would compute the array once more, to filter by its size before the others
        .select(F.explode_outer("posted").alias("key"), "doc_id", "sketch")
    )


def _blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of candidate groups, each with the blocks where it is compared.

    A group with more shingles than a block may have is cut into parts, and each pair of parts is a block, so
    every two members meet in one.
    """
    members = groups.unionAll(groups.select(F.col("root").alias("id"), "root")).distinct()
    members = members.join(sets.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "id")
    parts = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    other = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: x != F.col("part"))
    )
    return (
        members.join(parts, "root")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .select("id", "sketch", "root", "part", F.explode(other).alias("other"))
        .select("id", "sketch", F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near duplicates that each document belongs to, one row per input row.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that can be reached over links
    of a similarity of 0.75 or more) and ``kept`` (whether it is the document itself). Words are separated by white
    space, without regard to the case of A-Z. NULL texts and texts without words are linked with nothing. Rows
    with the same ``doc_id`` count as one document whose texts are all compared; rows without one come back with
    the id -1.
    """
    texts = documents.selectExpr("coalesce(cast(doc_id as long), -1) doc_id", "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"
    sketches = stored(texts.mapInArrow(_sketches, schema), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(firsts, "sets")
    sets = sketches.join(firsts.select(*same, F.col("first_id").alias("doc_id")), [*same, "doc_id"])
    sets = sets.select("doc_id", "n_shingles", "keys", "sketch")

    pairs = "a long, b long"
    posted = _posted(sets).repartition("key").sortWithinPartitions("key", "doc_id")
    groups = smallest_reachable(posted.mapInArrow(_candidates, pairs))
    blocks = texts.join(_blocks(groups, sets).withColumnRenamed("id", "doc_id"), "doc_id")
    blocks = blocks.repartition("block").sortWithinPartitions("block", "doc_id")
    groups = smallest_reachable(blocks.select("block", "doc_id", "sketch", "text").mapInArrow(_confirm, pairs))

    found = firsts.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    found = found.select(*same, F.coalesce("root", "first_id").alias("found"))
    component = F.coalesce("found", "doc_id")
    return (
        sketches.select("doc_id", *same)
        .join(found, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
