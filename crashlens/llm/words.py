"""Words of many texts at once: their places and 64-bit fingerprints, as numpy arrays.

Texts arrive as Arrow arrays inside Spark tasks. A text's words are runs of word bytes in its
UTF-8 form; no text is cut, and a word never crosses from one text into the next. Fingerprints
are polynomial hashes taken from one running sum, so any run of words costs the same to hash.
They are the same in every task and process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are scanned in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Word bytes when white space (space, tab to carriage return) separates words.
SPACED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Word bytes when everything in ASCII but letters and digits separates words.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    size = 1 << max(SLICE_BYTES.bit_length(), int(n).bit_length())
    return _kept_powers(size) if size <= 8 * SLICE_BYTES else _powers(size)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


_kept_powers = lru_cache(maxsize=4)(_powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every run, whatever its place."""
    up, down = _powers_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def fingerprints_of_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes from each start to its end."""
    return _run_hashes(_CODES[data], starts, ends)


@dataclass
class Words:
    """Words of a slice of texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  #: UTF-8 bytes of all the texts
    offsets: np.ndarray  #: where each text begins in ``data``, and the end of the last
    starts: np.ndarray  #: where each word begins in ``data``
    ends: np.ndarray  #: and ends
    first: np.ndarray
    hashes: np.ndarray  #: a fingerprint for each word

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``size`` words inside one text."""
        n = len(self.starts)
        at = np.flatnonzero(np.repeat(self.first[1:], self.counts) - np.arange(n) >= size)
        return at, _run_hashes(self.hashes, at, at + size)

    def whole(self) -> np.ndarray:
        """A fingerprint of each text's whole word sequence."""
        return _run_hashes(self.hashes, self.first[:-1], self.first[1:])

    def per_text(self, counted: np.ndarray) -> np.ndarray:
        """Sum over each text of a number given for every byte."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(counted, out=sums[1:])
        return np.diff(sums[self.offsets])


def scan(texts: pa.Array, word_bytes: np.ndarray = SPACED, fold_case: bool = False) -> Words:
    """Find the words of an Arrow string array; NULL counts as an empty text.

    ``fold_case`` makes fingerprints ignore the case of A-Z. ``data`` keeps the case.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]

    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = (_FOLDED_CODES if fold_case else _CODES)[data]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _run_hashes(codes, starts, ends))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes; every row comes once."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
