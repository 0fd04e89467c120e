"""Rearrange texts so that a model learns to fill in a missing middle, and restore them.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the end. Texts are handled in batches, as
one run of bytes. Moving a part means that its bytes shift by one distance: the changes of that distance are noted where
parts begin, and their running sum gives the shift of every byte. One scatter then writes all texts of the batch, and
one gather along the opposite shifts restores them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashlens.llm.words import scan, slices

#: What precedes the prefix, the suffix and the middle. No marker's first character may occur in one again, so
#: that markers can't arise where two parts meet.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])
_SIZES = np.array([len(m) for m in MARKERS])


def _shifts(begins: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """Distance that each of ``size`` bytes moves, when parts that begin there, in order, move by ``distances``."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, begins, np.diff(distances, prepend=0))
    return np.cumsum(changes)[:size]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _rearranged(texts: pa.Array, draws: np.ndarray, rate: int, suffix_rate: int) -> dict[str, pa.Array]:
    """Cut and rearrange a batch. ``draws`` holds four random numbers for each text."""
    w = scan(texts)
    begin, end = w.offsets[:-1], w.offsets[1:]
    word_ends = np.append(w.ends, 0)

    # a unit is a word with the white space before it; white space after the last word is one more
    last = np.where(w.counts > 0, word_ends[w.first[1:] - 1], begin)
    units = w.counts + (end > last)
    drawn = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)

    def place(cut: np.ndarray) -> np.ndarray:
        inner = word_ends[w.first[:-1] + np.clip(cut, 1, np.maximum(w.counts, 1)) - 1]
        return np.where(cut == 0, begin, np.where(cut > w.counts, end, inner))

    marked = np.zeros(len(texts), bool)
    for marker in MARKERS:
        marked |= pc.fill_null(pc.match_substring(texts, marker), False).to_numpy(zero_copy_only=False)
    moved = (end > begin) & ~marked & (draws[:, 2] % 100 < rate)
    suffix_first = draws[:, 3] % 100 < suffix_rate
    form = np.where(moved, np.where(suffix_first, 2, 1), 0)

    middle, suffix = (np.where(moved, place(cut), end) for cut in drawn.T)
    before, after = middle - begin, end - suffix
    offsets = np.append(0, np.cumsum(end - begin + moved * _SIZES.sum()))
    start = offsets[:-1]
    # where each part begins in the output
    to_prefix = start + moved * _SIZES[0] + (form == 2) * (_SIZES[1] + after)
    to_suffix = start + moved * _SIZES[1] + (form == 1) * (_SIZES[0] + before)
    to_middle = start + moved * (_SIZES.sum() + before + after)
    begins = np.stack([begin, middle, suffix], axis=1).ravel()
    distances = np.stack([to_prefix, to_middle, to_suffix], axis=1).ravel() - begins

    out = np.zeros(offsets[-1], np.uint8)
    out[np.arange(len(w.data)) + _shifts(begins, distances, len(w.data))] = w.data
    for marker, part in zip(MARKERS, (to_prefix, to_suffix, to_middle), strict=True):
        code = np.frombuffer(marker.encode(), np.uint8)
        out[part[moved][:, None] - len(code) + np.arange(len(code))] = code

    chars = np.append(0, np.cumsum((w.data & 0xC0) != 0x80))
    return {
        "n": pa.array(units),
        "form": pa.array(_FORMS[form]),
        "prefix_chars": pa.array(chars[middle] - chars[begin], mask=~moved),
        "middle_chars": pa.array(chars[suffix] - chars[middle], mask=~moved),
        "output": _strings(out, offsets),
    }


def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that a batch was made from, by the markers in it."""
    binary = outputs.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    begin, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    form = forms.to_numpy(zero_copy_only=False)
    moved, suffix_first = form != PLAIN, form == SUFFIX_FIRST

    at = [begin + pc.find_substring(outputs, m).to_numpy(zero_copy_only=False) for m in MARKERS]
    prefix, suffix, middle = (np.where(moved, a + n, begin) for a, n in zip(at, _SIZES, strict=True))
    prefix_size = np.where(moved, np.where(suffix_first, at[2], at[1]) - prefix, end - begin)
    suffix_size = np.where(moved, np.where(suffix_first, at[0], at[2]) - suffix, 0)
    middle_size = np.where(moved, end - middle, 0)

    sizes = np.stack([prefix_size, middle_size, suffix_size], axis=1).ravel()
    begins = np.cumsum(sizes) - sizes
    distances = np.stack([prefix, middle, suffix], axis=1).ravel() - begins
    total = int(sizes.sum())
    text = data[np.arange(total) + _shifts(begins, distances, total)]
    return _strings(text, np.append(0, np.cumsum(sizes))[::3])


def move_middles(documents: DataFrame, rate: int = 50, suffix_rate: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_rate`` percent of these with the suffix first.

    Cuts fall after units: a word with the white space before it, or white space at the end. They and the form follow
    from a hash of ``seed`` and ``doc_id``, so reruns agree and rows of equal id and text come out alike. Returns one row
    per input row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (NULL for plain texts) and
    ``output``. Empty texts, NULL (taken as empty) and texts that hold a marker stay plain. Columns other than ``doc_id``
    and ``text`` are ignored. Rows are independent, so nothing is shuffled.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                draws = np.frombuffer(b"".join(part.column("draws").to_pylist()), ">u4").astype(np.int64).reshape(-1, 4)
                columns = _rearranged(part.column("text"), draws, rate, suffix_rate)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns.values()], ["doc_id", *columns])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draws = F.unhex(F.substring(F.sha2(key, 256), 1, 32)).alias("draws")
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), draws)
    return texts.mapInArrow(rearrange, schema)


def restore_texts(moved: DataFrame) -> DataFrame:
    """Add ``restored`` to rows with ``output`` and ``form``: the text before its middle was moved."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "output"):
                texts = _restored(part.column("output"), part.column("form"))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "restored"])

    return moved.mapInArrow(restore, StructType([*moved.schema.fields, StructField("restored", StringType())]))
