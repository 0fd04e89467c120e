"""Find passages that documents share, with sparse suffix arrays.

Only suffixes that begin at minimisers are kept: of every stretch of a text as long as the shortest
passage, the run of words with the lowest fingerprint. The choice depends on the words alone, so a
shared passage has the same minimisers wherever it stands. Suffixes whose first words occur once are
dropped. The others are sorted with the words that follow, and with those before them, and neighbours
in either order are compared and extended to the right and left. Stretches that no neighbour shares are
looked up by fingerprint. Around first words that are too frequent to be sorted together, every stretch
is looked up by fingerprint, wherever its copies stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.groups import whole_groups
from crashlens.llm.words import Words, mixed, scan, slices

LEAST_WORDS = 50
RUN = 10
#: Suffixes with the same first words that are sorted together; around more, equal stretches are brought together.
GROUP_ROWS = 50_000


def _slide(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The best of every ``width`` values in a row, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _lowest_runs(w: Words, least: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of the run at each word, and the lowest one in the stretch of ``least`` words from there.

    Runs and stretches that leave their text count for nothing.
    """
    n = len(w.starts)
    at, found = w.windows(run)
    runs = np.zeros(n, np.uint64)
    runs[at] = found
    lowest = _slide(runs[: n - run + 1], least - run + 1, np.minimum)
    inside = np.zeros(len(lowest), bool)
    inside[w.windows(least)[0]] = True
    return runs, np.where(inside, lowest, 0)


def minimisers(w: Words, least: int = LEAST_WORDS, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of the runs that are lowest in some stretch of ``least`` words of a text."""
    if len(w.starts) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = least - run + 1
    runs, lowest = _lowest_runs(w, least, run)
    edge = np.zeros(width - 1, np.uint64)
    highest = _slide(np.concatenate([edge, lowest, edge]), width, np.maximum)
    chosen = np.flatnonzero((highest == runs[: len(highest)]) & (highest > 0))
    return chosen, runs[chosen]


def _suffix_starts(least: int) -> Callable:
    """One row for each text and fingerprint, with all its places: a line may be repeated thousands of times."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w = scan(part.column("text"))
                at, keys = minimisers(w, least)
                order = np.lexsort((at, keys, w.text_of_word()[at]))
                at, keys = at[order], keys[order]
                text = w.text_of_word()[at]
                new = np.ones(len(at), bool)
                new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
                first = np.flatnonzero(new)
                places = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(at - w.first[text]))
                columns = [pa.array(keys[first].view(np.int64)), pa.array(part.column("doc_id").to_numpy()[text[first]]), places]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "places"])

    return starts


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _stretches(part: pa.RecordBatch, frequent: np.ndarray, least: int) -> pa.RecordBatch | None:
    """Every stretch of ``least`` words whose lowest run is a ``frequent`` one: a row for each, with all its spans.

    A stretch that overlaps itself in a text, as in words said over and over, has one span there.
    """
    w = scan(part.column("text"))
    if len(w.starts) < least:
        return None
    at, found = w.windows(least)
    chosen = np.isin(_lowest_runs(w, least, RUN)[1][at], frequent)
    at, found = at[chosen], found[chosen]
    text = w.text_of_word()[at]
    docs = part.column("doc_id").to_numpy()[text]
    order = np.lexsort((at, docs, found))
    at, found, text, docs = at[order], found[order], text[order], docs[order]
    new = np.ones(len(at), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1]) | (np.diff(at) > least)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    places = at - w.first[text]
    keys, begins = np.unique(found[first], return_index=True)
    bounds = np.append(begins, len(first))
    spans = [_lists(bounds, x) for x in (docs[first], places[first], places[last] + least)]
    no_words = pa.array([b""] * len(keys), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), no_words, no_words, *spans], _CONTEXT)


_CONTEXT = ["key", "right", "left", "docs", "places", "ends"]


def _contexts(least: int) -> Callable:
    """The words after each kept suffix start, and those before it in backward order.

    Starts of a batch with the same words on both sides are one row: a line that is repeated over and over
    has the same surroundings at nearly all of its starts. First words without places are too frequent for that:
    the stretches around them are rows of their own, which have ``ends``.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[int, bytes, bytes], list[tuple[int, int]]] = {}
            frequent, having = set(), []
            for i, (doc, text, starts) in enumerate(zip(*(batch.column(c) for c in ("doc_id", "text", "starts")), strict=True)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                doc, starts = doc.as_py(), starts.as_py()
                many = [start["key"] for start in starts if start["places"] is None]
                if many:
                    frequent.update(many)
                    having.append(i)
                for key, p in ((start["key"], p) for start in starts for p in start["places"] or ()):
                    if p < len(words):
                        right, left = words[p : p + least], words[max(0, p - least + RUN) : p][::-1]
                        rows.setdefault((key, b" ".join(right), b" ".join(left)), []).append((doc, p))
            places = [sorted(found) for found in rows.values()]
            columns = [pa.array([row[i] for row in rows], k) for i, k in enumerate((pa.int64(), pa.binary(), pa.binary()))]
            columns += [pa.array([[place[i] for place in found] for found in places], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.list_(pa.int64()))], _CONTEXT)
            if having:
                keys = np.array(sorted(frequent), np.int64).view(np.uint64)
                for part in slices(batch.select(["doc_id", "text"]).take(pa.array(having))):
                    found = _stretches(part, keys, least)
                    if found is not None:
                        yield found

    return contexts


def _hashed_words(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words begin and end among all words, and a fingerprint of every word.

    Scanning takes many times the room of a text, so texts are scanned some at a time.
    """
    counts, hashes = [[0]], []
    for batch in table.select([column]).to_batches():
        for part in slices(batch, column):
            w = scan(part.column(column))
            counts.append(w.counts)
            hashes.append(w.hashes)
    return np.cumsum(np.concatenate(counts)), np.concatenate(hashes)


def _common(words: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of first words that the texts ``a`` and ``b`` have in common, pair by pair."""
    first, hashes = words
    counts = np.diff(first)
    most = np.minimum(counts[a], counts[b])
    same, alive = np.zeros(len(a), np.int64), np.arange(len(a))
    for i in range(int(most.max(initial=0))):
        alive = alive[most[alive] > i]
        alive = alive[hashes[first[a[alive]] + i] == hashes[first[b[alive]] + i]]
        same[alive] += 1
    return same


def _prefixes(words: tuple[np.ndarray, np.ndarray], most: int) -> np.ndarray:
    """Fingerprints of the first 0, 1, ... ``most`` words of each text; 0 where a text has fewer."""
    first, hashes = words
    counts = np.diff(first)
    out = np.zeros((most + 1, len(counts)), np.uint64)
    out[0] = 1
    for i in range(most):
        longer = np.flatnonzero(counts > i)
        out[i + 1, longer] = mixed(out[i, longer] + hashes[first[longer] + i])
    return out


def _repeated_stretches(table: pa.Table, least: int) -> pa.RecordBatch:
    """Spans of the stretches that stand in several places; equal ones follow each other."""
    keys = table["key"].to_numpy()
    sizes = pc.list_value_length(table["docs"]).to_numpy().astype(np.int64)
    docs, starts, ends = (pc.list_flatten(table[c]).to_numpy() for c in ("docs", "places", "ends"))
    begins = np.cumsum(sizes) - sizes
    several = np.flatnonzero((sizes > 1) | (ends[begins] - starts[begins] > least))
    same = np.flatnonzero(keys[1:] == keys[:-1])
    rows, beside = np.concatenate([several, same, same + 1]), np.concatenate([several, same + 1, same])
    times = sizes[rows]
    at = np.arange(int(times.sum())) + np.repeat(begins[rows] - np.cumsum(times) + times, times)
    columns = [pa.array(x, pa.int64()) for x in (docs[at], starts[at], ends[at], np.repeat(docs[begins[beside]], times))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "other_id"])


def _neighbours(least: int) -> Callable:
    """Spans of at least ``least`` words around suffix starts that stand elsewhere too.

    The best partner to the right and the best to the left stand beside a start in the two orders. A third one may
    share less on each side and yet enough in all; where no neighbour covers a stretch of ``least`` words around a
    start, that stretch is looked up by its fingerprint.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for table, _, continued in whole_groups(batches, "key", GROUP_ROWS):
            if continued:
                table = pa.concat_tables([last, table]).combine_chunks()
            last = table.slice(table.num_rows - 1)
            by_stretch = pc.is_valid(table["ends"])
            if pc.any(by_stretch).as_py():
                yield _repeated_stretches(table.filter(by_stretch).combine_chunks(), least)
                table = table.filter(pc.invert(by_stretch)).combine_chunks()
                if not table.num_rows:
                    continue
            right, left = (_hashed_words(table, c) for c in ("right", "left"))
            keys = table["key"].to_numpy()
            sizes = pc.list_value_length(table["docs"]).to_numpy().astype(np.int64)
            docs, places = (pc.list_flatten(table[c]).to_numpy() for c in ("docs", "places"))
            begins = np.cumsum(sizes) - sizes
            lowest = docs[begins]
            found = []

            def add(rows: np.ndarray, before: np.ndarray, after: np.ndarray, others: np.ndarray) -> None:
                """Spans around every place of the rows, each beside the document ``others``."""
                times = sizes[rows]
                at = np.arange(int(times.sum())) + np.repeat(begins[rows] - np.cumsum(times) + times, times)
                before, after, others = (np.repeat(x, times) for x in (before, after, others))
                found.append((docs[at], places[at] - before, places[at] + after, others))

            # words that a start is known to share with one partner: after it, and before it
            known = []

            def note(rows: np.ndarray, before: np.ndarray, after: np.ndarray, others: np.ndarray) -> None:
                add(rows, before, after, others)
                reach = np.full((2, len(keys)), -1, np.int64)
                reach[:, rows] = after, before
                known.append(reach)

            n_after, n_before = np.diff(right[0]), np.diff(left[0])
            several = np.flatnonzero((sizes > 1) & (n_after + n_before >= least))
            note(several, n_before[several], n_after[several], lowest[several])
            for first, second in (("right", "left"), ("left", "right")):
                order = pc.sort_indices(table, [(c, "ascending") for c in ("key", first, second)]).to_numpy()
                order = order.astype(np.int64)
                a, b = order[:-1], order[1:]
                a, b = a[keys[a] == keys[b]], b[keys[a] == keys[b]]
                after, before = _common(right, a, b), _common(left, a, b)
                long = after + before >= least
                a, b, after, before = a[long], b[long], after[long], before[long]
                note(a, before, after, lowest[b])
                note(b, before, after, lowest[a])
            rights, lefts = _prefixes(right, least), _prefixes(left, least - RUN)
            for n in range(RUN + 1, least):
                fits = np.flatnonzero((n_after >= n) & (n_before >= least - n))
                stretch = mixed(rights[n, fits] ^ mixed(lefts[least - n, fits]))
                order = np.argsort(stretch)
                same = stretch[order][1:] == stretch[order][:-1]
                a, b = fits[order[:-1][same]], fits[order[1:][same]]
                covered = np.logical_or.reduce([(after >= n) & (before >= least - n) for after, before in known])
                for x, y in ((a, b), (b, a)):
                    x, y = x[~covered[x]], y[~covered[x]]
                    add(x, np.full(len(x), least - n), np.full(len(x), n), lowest[y])
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "other_id"])

    return neighbours


def shared_passages(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least`` words that stand elsewhere too, one row per passage.

    Returns ``doc_id``, ``start`` and ``end`` (word places, end exclusive) and ``other_id``, the smallest id found
    beside it in sorted order (the document itself, if it repeats itself). Overlapping passages of a document are
    one row. Words are separated by white space and compared as they are. Documents without such a passage, and
    NULL or short texts, have no rows. Rows without a ``doc_id`` count as one document with the id -1.
    """
    texts = documents.selectExpr("coalesce(cast(doc_id as long), -1) doc_id", "text")
    starts = texts.mapInArrow(_suffix_starts(least), "key long, doc_id long, places array<long>")
    repeated = starts.groupBy("key").agg(F.sum(F.size("places")).alias("n")).where("n > 1")
    places = F.when(F.col("n") <= GROUP_ROWS, F.col("places")).alias("places")
    kept = starts.join(repeated, "key").groupBy("doc_id").agg(F.collect_set(F.struct("key", places)).alias("starts"))
    suffixes = texts.join(kept, "doc_id").mapInArrow(
        _contexts(least), "key long, right binary, left binary, docs array<long>, places array<long>, ends array<long>"
    )
    suffixes = suffixes.repartition("key").sortWithinPartitions("key", "right")
    found = suffixes.mapInArrow(_neighbours(least), "doc_id long, start long, end long, other_id long")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.max("end").over(earlier) < F.col("start"), F.lit(True)).cast("long")
    return (
        found.groupBy("doc_id", "start", "end")
        .agg(F.min("other_id").alias("other_id"))
        .withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(Window.partitionBy("doc_id").orderBy("start", "end")))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .drop("passage")
    )
