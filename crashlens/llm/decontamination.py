"""Find passages of benchmark items in documents: a prefix-filtered set join.

An item is cut into windows of ten words. A window is a set of shingles, and occurs in a document only if all of
them do. So it is enough to join one of them, the necessary prefix: the one that is rarest in the documents.

The documents are read once. A bit table of fixed size tells which of their shingles may belong to an item; only
where all shingles of a window may stand in a row are they posted. Spark then counts the postings of each shingle,
picks the rarest of each window, and joins windows and postings on it. The shingle's place in the window tells where
the window would begin. It must lie inside the text there, and its whole word sequence must be the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import stored
from crashlens.llm.words import ALPHANUMERIC, scan, slices

WINDOW = 10
SHINGLE = 5
PLACES = WINDOW - SHINGLE + 1

#: Bits for each shingle of the items in the table that every task gets, and its largest size (16 MB). A fuller table
#: lets more shingles through to the join; the result is the same.
BITS_PER_SHINGLE = 32
MOST_BITS = 1 << 27
#: Bits in a row of Spark's bitmap functions.
_ROW_BITS = 1 << 15

_POSTINGS = "postings array<struct<at: long, shingle: long, windows: array<long>>>"


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each item with their shingles; one of fewer than ten words is its own only shingle."""
    for batch in batches:
        for part in slices(batch):
            w = scan(part.column("text"), ALPHANUMERIC, fold_case=True)
            shingles = np.zeros(len(w.starts), np.uint64)
            at, found = w.windows(SHINGLE)
            shingles[at] = found
            at, windows = w.windows(WINDOW)
            short = np.flatnonzero((w.counts > 0) & (w.counts < WINDOW))
            whole = w.whole()[short]
            owner = np.concatenate([w.text_of_word()[at], short])
            sizes = np.concatenate([np.full(len(at), PLACES), np.ones(len(short), np.int64)])
            flat = np.concatenate([shingles[at[:, None] + np.arange(PLACES)].ravel(), whole])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("item").take(pa.array(owner)),
                    pa.array(np.concatenate([np.full(len(at), WINDOW), w.counts[short]])),
                    _signed(np.concatenate([windows, whole])),
                    _lists(np.append(0, np.cumsum(sizes)), _signed(flat)),
                ],
                ["item", "length", "window", "shingles"],
            )


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """A bit for each value that the lowest bits of a shingle can have; set where an item has such a shingle."""
    wanted = max(shingles.count() * BITS_PER_SHINGLE, _ROW_BITS)
    bits = min(1 << (wanted - 1).bit_length(), MOST_BITS)
    bit = F.pmod("shingle", F.lit(bits)) + 1
    rows = shingles.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    table = np.zeros((bits // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows.collect():
        table[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _posted(table: np.ndarray, short: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings of each document. ``short`` lists the lengths of windows of fewer than ten words."""
    mask = np.uint64(8 * len(table) - 1)

    def known(shingles: np.ndarray) -> np.ndarray:
        bit = shingles & mask
        return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch):
                w = scan(part.column("text"), ALPHANUMERIC, fold_case=True)
                n = len(w.starts)
                at, found = w.windows(SHINGLE)
                shingles = np.zeros(n, np.uint64)
                shingles[at] = found
                there = np.zeros(n + PLACES, np.int64)
                there[at + 1] = known(found)
                before = np.cumsum(there)
                begins, found = w.windows(WINDOW)
                full = before[begins + PLACES] - before[begins] == PLACES
                # windows that may be those of items, by where they begin; 0 elsewhere
                windows = np.zeros(n + PLACES, np.uint64)
                windows[begins[full] + PLACES - 1] = found[full]
                places = [np.unique(begins[full][:, None] + np.arange(PLACES))]
                values, sizes = [shingles[places[0]]], [np.full(len(places[0]), PLACES)]
                around = windows[places[0][:, None] + np.arange(PLACES)].ravel()
                for length in short:
                    at, found = w.windows(length)
                    own = known(found)
                    places.append(at[own])
                    values.append(found[own])
                    sizes.append(np.zeros(int(own.sum()), np.int64))
                at, value, size = map(np.concatenate, (places, values, sizes))
                inner = _lists(np.append(0, np.cumsum(size)), _signed(around))

                text = w.text_of_word()[at]
                order = np.argsort(text, kind="stable")
                postings = pa.StructArray.from_arrays(
                    [pa.array((at - w.first[text])[order]), _signed(value[order]), inner.take(pa.array(order))],
                    ["at", "shingle", "windows"],
                )
                bounds = np.searchsorted(text[order], np.arange(part.num_rows + 1))
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                columns = [rows, part.column("doc_id"), pa.array(w.counts), _lists(bounds, postings)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "postings"])

    return post


def find_benchmark_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that stand inside a window of an item.

    Returns one row per input row: ``doc_id``, ``n_words``, ``hit_words`` (places of the hit words, in order) and
    ``items`` (ids of the items, as sorted strings). Words are runs of letters, digits and characters outside
    ASCII, without regard to the case of A-Z. An item of fewer than ten words is one window; NULL and empty texts
    have no words and no windows. Repeated rows and rows without an id are documents of their own. Items without an id
    still hit words. With no items, nothing is hit. Other columns are ignored.
    """
    windows = (
        items.selectExpr("cast(item_id as string) item", "text")
        .mapInArrow(_item_windows, "item string, length long, window long, shingles array<long>")
        .groupBy("window", "length")
        .agg(F.first("shingles").alias("shingles"), F.collect_set("item").alias("items"))
    )
    windows = stored(windows, "item-windows")
    table = _bit_table(windows.select(F.explode("shingles").alias("shingle")).distinct())
    short = sorted(r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    found = texts.mapInArrow(_posted(table, short), f"row long, doc_id long, n_words long, {_POSTINGS}")
    found = stored(found, "shingle-postings")

    # the rarest shingle of each window whose shingles all occur
    postings = found.select("row", F.inline("postings"))
    rarity = postings.groupBy("shingle").agg(F.count("*").alias("n"))
    prefixes = (
        windows.select("window", "length", F.size("shingles").alias("size"), F.posexplode("shingles").alias("place", "shingle"))
        .join(rarity, "shingle")
        .groupBy("window", "length", "size")
        .agg(F.min(F.struct("n", "place", "shingle")).alias("rarest"), F.count("*").alias("there"))
        .where("there = size")
        .select("window", "length", "rarest.place", "rarest.shingle")
        .join(windows.select("window", "length", "items"), ["window", "length"])
    )
    same = (F.col("length") < WINDOW) | (F.get("windows", PLACES - 1 - F.col("place")) == F.col("window"))
    begin = F.col("at") - F.col("place")
    hits = (
        postings.join(prefixes, "shingle")
        .where(same)
        .groupBy("row")
        .agg(
            F.collect_set(F.struct(begin.alias("begin"), (begin + F.col("length") - 1).alias("last"))).alias("spans"),
            F.collect_set("items").alias("items"),
        )
    )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["last"])))
    hits = hits.select(
        "row",
        F.array_sort(F.array_distinct(places)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    return (
        found.select("row", "doc_id", "n_words")
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("hit_words", F.array().cast("array<long>")).alias("hit_words"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
