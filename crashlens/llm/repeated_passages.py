"""Remove repeated passages by window fingerprints, grouped by prefix.

Every word of the corpus begins a suffix: the words from there to the end of its document. Suffixes are
compared through fingerprints of their prefixes, of 1, 2, 4 and 8 words and of a whole window. The
shorter ones only split the work, as in prefix-partitioned suffix trees: the corpus is counted by prefix,
common prefixes are lengthened and rare ones packed together, until each group of suffixes fits in
memory. No tree is built: a task sorts the windows of a group by fingerprint, and of equal ones all but
the first are repeats. Windows that overlap in a document add up to its maximal repeats.

Suffixes travel as packed arrays of about 12 bytes each, not as rows or texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import Words, scan, slices

#: Numbers of words whose fingerprints give a digit of 8 bits each to the prefix code of a suffix.
PREFIX_WORDS = (1, 2, 4, 8)
#: Suffixes that a group should have at most, and bytes of text that are packed at a time.
GROUP_SUFFIXES = 2_000_000
PACKED_BYTES = 4 << 20

#: Texts without an id get numbers from here on, by their content.
UNNAMED = 1 << 62

_SUFFIXES = "part long, docs array<long>, sizes array<int>, starts binary, nodes binary"


def _suffixes(w: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes with a whole window: first word, prefix code of 32 bits, and fingerprint at window depth."""
    at, nodes = w.windows(window)
    code = np.zeros(len(at), np.uint32)
    for words in PREFIX_WORDS:
        begins, digits = w.windows(min(words, window))
        digit = np.zeros(len(w.starts), np.uint32)
        digit[begins] = digits >> np.uint64(56)
        code = (code << np.uint32(8)) | digit[at]
    return at, code, nodes


class PrefixGroups:
    """Groups of suffixes by prefixes of variable length.

    The first table has a group for each code of two digits. Where these are too many suffixes, it points to
    a table of the next digit instead (as ``-1 - row``).
    """

    def __init__(self) -> None:
        self.tables: list[np.ndarray] = []
        self.groups = 0

    def find(self, code: np.ndarray) -> np.ndarray:
        """Group of each suffix, or ``-1 - row`` where the prefix is to be lengthened."""
        found = np.full(len(code), -1, np.int64)
        for depth, table in enumerate(self.tables):
            open_ = np.flatnonzero(found < 0)
            row = -1 - found[open_]
            digit = code[open_] >> np.uint32(16) if depth == 0 else (code[open_] >> np.uint32(16 - 8 * depth)) & 0xFF
            found[open_] = table[row, digit]
        return found

    def lengthen(self, counts: np.ndarray, most: int) -> bool:
        """Add a table from counts by (row, next digits); true if some prefixes are still too common."""
        flat = counts.ravel()
        heavy = (flat > most) & (len(self.tables) < len(PREFIX_WORDS) - 2)
        light = np.where(heavy, 0, flat)
        table = self.groups + np.cumsum(light) // most
        self.groups = int(table[-1]) + 1
        table[heavy] = -1 - np.arange(int(heavy.sum()))
        self.tables.append(table.reshape(counts.shape))
        return bool(heavy.any())


def _count_prefixes(known: PrefixGroups, shape: tuple[int, int], window: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        depth = len(known.tables)
        for batch in batches:
            for part in slices(batch):
                _, code, _ = _suffixes(scan(part.column("text")), window)
                row = -1 - known.find(code)
                digit = code >> np.uint32(16) if depth == 0 else (code >> np.uint32(16 - 8 * depth)) & 0xFF
                total += np.bincount((row * shape[1] + digit)[row >= 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["prefix", "n"])

    return count


def prefix_groups(texts: DataFrame, window: int, most: int) -> PrefixGroups:
    """Count suffixes by prefix over all texts and lengthen common prefixes, a pass for each length."""
    groups, shape = PrefixGroups(), (1, 1 << 16)
    while True:
        counts = texts.select("text").mapInArrow(_count_prefixes(groups, shape, window), "prefix long, n long")
        rows = counts.groupBy("prefix").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(shape[0] * shape[1], np.int64)
        total[rows["prefix"].to_numpy()] = rows["n"].to_numpy()
        if not groups.lengthen(total.reshape(shape), most):
            return groups
        shape = (int((groups.tables[-1] < 0).sum()), 256)


def _packed(part: int, docs: np.ndarray, starts: np.ndarray, nodes: np.ndarray | None) -> tuple:
    """One row for suffixes sorted by document and start; without nodes, they are known repeats."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    sizes = np.diff(np.append(first, len(docs)))
    narrow = np.uint16 if starts.max() < 1 << 16 else np.uint32
    kept = narrow().tobytes()[:0] if nodes is None else nodes.tobytes()
    return part, docs[first], sizes, np.array([narrow().itemsize], np.uint8).tobytes() + starts.astype(narrow).tobytes(), kept


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    docs = np.repeat(np.array(row["docs"], np.int64), row["sizes"])
    kind = np.uint16 if row["starts"][0] == 2 else np.uint32
    return docs, np.frombuffer(row["starts"], kind, offset=1).astype(np.int64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = ["part", "docs", "sizes", "starts", "nodes"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _deal(groups: PrefixGroups, window: int) -> Callable:
    """Deal suffixes out to groups. Of equal windows in a packet only the first goes there."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet in slices(batch, most=PACKED_BYTES):
                found = []
                for part in slices(packet):
                    w = scan(part.column("text"))
                    at, code, nodes = _suffixes(w, window)
                    text = w.text_of_word()[at]
                    found.append((part.column("doc_id").to_numpy()[text], at - w.first[text], groups.find(code), nodes))
                docs, starts, group, nodes = (np.concatenate(x) for x in zip(*found, strict=True))
                if not len(docs):
                    continue
                order = np.lexsort((starts, docs))
                docs, starts, group, nodes = docs[order], starts[order], group[order], nodes[order]
                _, leads, lead = np.unique(nodes, return_index=True, return_inverse=True)
                first = np.zeros(len(nodes), bool)
                first[leads] = True
                # the same place of a repeated row is no repeat
                later = (docs != docs[leads][lead]) | (starts != starts[leads][lead])
                rows = []
                if later.any():
                    rows.append(_packed(-1 - int(nodes[0] >> np.uint64(2)), docs[later], starts[later], None))
                docs, starts, group, nodes = docs[first], starts[first], group[first], nodes[first]
                order = np.argsort(group, kind="stable")
                edges = np.flatnonzero(np.diff(group[order])) + 1
                for own in np.split(order, edges):
                    rows.append(_packed(int(group[own[0]]), docs[own], starts[own], nodes[own]))
                yield _batch(rows)

    return deal


def _repeats(shelves: int) -> Callable:
    """Find the equal windows of each group and send the repeats on to the shelves of their documents."""

    def shelved(docs: np.ndarray, starts: np.ndarray) -> list[tuple]:
        shelf = np.mod(docs, shelves)
        order = np.lexsort((starts, docs, shelf))
        edges = np.flatnonzero(np.diff(shelf[order])) + 1
        return [_packed(int(shelf[own[0]]), docs[own], starts[own], None) for own in np.split(order, edges)]

    def equal_windows(rows: list[dict]) -> list[tuple]:
        places = [_unpacked(row) for row in rows]
        docs, starts = (np.concatenate(x) for x in zip(*places, strict=True))
        nodes = np.concatenate([np.frombuffer(row["nodes"], np.uint64) for row in rows])
        order = np.argsort(nodes, kind="stable")
        same = np.zeros(len(order), bool)
        same[1:] = nodes[order][1:] == nodes[order][:-1]
        inner = same.copy()
        inner[:-1] |= same[1:]
        order, same = order[inner], same[inner]
        if not len(order):
            return []
        docs, starts, node = docs[order], starts[order], np.cumsum(~same)
        order = np.lexsort((starts, docs, node))
        docs, starts, node = docs[order], starts[order], node[order]
        lead = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        lead = np.repeat(lead, np.diff(np.append(lead, len(node))))
        later = (docs != docs[lead]) | (starts != starts[lead])
        return shelved(docs[later], starts[later]) if later.any() else []

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] < 0:
                    yield _batch(shelved(*_unpacked(row)))
                    continue
                if waiting and waiting[0]["part"] != row["part"]:
                    yield _batch(equal_windows(waiting))
                    waiting = []
                waiting.append(row)
        if waiting:
            yield _batch(equal_windows(waiting))

    return repeats


def _remove(window: int) -> Callable:
    """Take the repeats out of the texts of a shelf."""

    def remove(repeats: pa.Table, texts: pa.Table) -> pa.Table:
        found: dict[int, list[np.ndarray]] = {}
        for row in repeats.to_pylist():
            starts = _unpacked(row)[1]
            for doc, own in zip(row["docs"], np.split(starts, np.cumsum(row["sizes"])[:-1]), strict=True):
                found.setdefault(doc, []).append(own)
        rows = []
        for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"], strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            spans: list[tuple[int, int]] = []
            if doc in found:
                starts = np.unique(np.concatenate(found[doc]))
                gaps = np.flatnonzero(np.diff(starts) > window) + 1
                runs = np.split(starts[starts < len(words)], gaps)
                spans = [(int(r[0]), min(int(r[-1]) + window, len(words))) for r in runs if len(r)]
            keep = np.ones(len(words), bool)
            for a, b in spans:
                keep[a:b] = False
            kept = words if not spans else compress(words, keep.tolist())
            rows.append((doc, len(words), [{"start": a, "end": b} for a, b in spans], b" ".join(kept).decode("utf-8", "replace")))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "removed": span, "kept_text": pa.string()}
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(kinds.items())})

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = 20, most: int = GROUP_SUFFIXES) -> DataFrame:
    """Each document without the passages that stand earlier in the corpus, one row per input row.

    A passage is a run of words covered by windows of ``window`` consecutive words whose sequence also starts
    earlier: in a document of smaller ``doc_id``, or before in the same one. Windows are judged on the input.
    Returns ``doc_id``, ``n_words``, ``removed`` (spans of word places) and ``kept_text`` (the other words, joined by
    one space). NULL and empty texts have no words. Repeated rows count as one document, and all keep the same words;
    rows of one ``doc_id`` should have one text. Texts without a ``doc_id`` come after all others, in an order of
    their own. An empty table gives an empty table.
    """
    unnamed = f"{UNNAMED} + (xxhash64(text) & {UNNAMED - 1})"
    texts = documents.selectExpr(f"coalesce(cast(doc_id as long), {unnamed}) doc_id", "text")
    groups = prefix_groups(texts, window, most)
    shelves = 8 * groups.groups + 1
    suffixes = texts.mapInArrow(_deal(groups, window), _SUFFIXES)
    suffixes = suffixes.repartition("part").sortWithinPartitions("part")
    repeats = suffixes.mapInArrow(_repeats(shelves), _SUFFIXES)
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string"
    shelf = F.pmod("doc_id", F.lit(shelves)).alias("shelf")
    shelved = texts.select(shelf, "doc_id", "text").groupBy("shelf")
    left = repeats.groupBy("part").cogroup(shelved).applyInArrow(_remove(window), schema)
    return left.withColumn("doc_id", F.when(F.col("doc_id") < UNNAMED, F.col("doc_id")))
