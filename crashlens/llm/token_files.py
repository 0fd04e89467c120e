"""Write documents as token ids into Parquet files, and read them back selectively.

A file has one row per document, in ascending ``doc_id`` order through all files: ``doc_id``,
``n_tokens`` and the list ``ids``, which ends with the end id. Ids are dictionary-encoded and
bit-packed, counts and keys delta-encoded; row groups and pages have a set size, and page indexes
let a reader fetch the ids of a range of documents, or only the counts, without the rest.

Texts are cut where byte-level tokenizers always begin a new piece: before white space and between
letters, digits and signs. Each distinct piece is encoded once per task, by the tokenizers library,
and the results are put together. Texts that quote a token added to the vocabulary, such as a control
token, are encoded whole, as the library finds such tokens before it cuts a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import SPACED, fingerprints_of_runs, slices

#: Texts are encoded in groups of about this many bytes, and about this many encoded pieces are kept.
GROUP_BYTES = 1 << 20
KEPT_PIECES = 1_000_000
JOINED_PIECES = 1000

WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}

_SPACE, _LETTER, _DIGIT, _SIGN, _QUOTE, _OTHER, _OTHER_END = range(7)


def _kinds() -> np.ndarray:
    """Kind of each byte; ``_OTHER_END`` may end white space outside ASCII."""
    kinds = np.full(256, _SIGN, np.uint8)
    kinds[~SPACED] = _SPACE
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
    kinds[0x30:0x3A] = _DIGIT
    kinds[0x27] = _QUOTE
    kinds[0x80:] = _OTHER
    kinds[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = _OTHER_END
    return kinds


def _cuts() -> np.ndarray:
    """Whether a new piece surely begins between two bytes of these kinds; not cutting is always right."""
    cuts = np.zeros((7, 7), bool)
    cuts[[_LETTER, _DIGIT, _SIGN, _QUOTE, _OTHER], _SPACE] = True
    for before in (_LETTER, _DIGIT):
        cuts[before, [k for k in (_LETTER, _DIGIT, _SIGN, _QUOTE) if k != before]] = True
    cuts[_SIGN, [_LETTER, _DIGIT]] = True
    return cuts


_KIND, _CUT = _kinds(), _cuts().ravel()


class KnownPieces:
    """Encoded pieces, sorted by fingerprint: where each one's ids stand in ``ids``, and how many groups had it."""

    def __init__(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins, self.sizes, self.uses = (np.zeros(0, np.int32) for _ in range(3))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of the sorted keys stands or would stand, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        there = at < len(self.keys)
        there[there] = self.keys[at[there]] == keys[there]
        return at, there

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Add sorted keys that are not there yet."""
        at = np.searchsorted(self.keys, keys)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.keys, self.begins = np.insert(self.keys, at, keys), np.insert(self.begins, at, begins)
        self.sizes, self.uses = np.insert(self.sizes, at, sizes), np.insert(self.uses, at, 0)
        self.ids = np.concatenate([self.ids, ids])

    def forget(self, most: int) -> None:
        """Keep the ``most`` pieces that the most groups had; older uses count half from now on."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:most])
        self.ids = _gathered(self.ids, self.begins[kept], self.sizes[kept])
        self.keys, self.sizes, self.uses = self.keys[kept], self.sizes[kept], self.uses[kept] // 2
        self.begins = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)


def _gathered(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` from each begin, one after the other."""
    place = np.cumsum(sizes) - sizes
    return ids[np.repeat(begins - place, sizes) + np.arange(int(sizes.sum()))]


class PieceEncoder:
    """Encodes batches of texts; a piece that many of them have is encoded only once."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        #: tokens that begin with a space, which byte-level vocabularies write as this letter
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known = KnownPieces()

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has."""
        encoded = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([*encoded, np.zeros(0, np.int32)]), np.array([len(e) for e in encoded], np.int64)

    def _encode_joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For pieces that begin with their only space: they are encoded as running text and told apart by it."""
        ids, _ = self._ids([str(b"".join(pieces[i : i + JOINED_PIECES]), "utf-8") for i in range(0, len(pieces), JOINED_PIECES)])
        return ids, np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Token ids of each text, then the end id; NULL counts as an empty text."""
        quoting = np.zeros(len(texts), bool)
        for token in self.added:
            quoting |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not quoting.any():
            return self._encode_by_piece(texts, end_id)
        whole = self.tokenizer.encode_batch_fast(texts.filter(pa.array(quoting)).to_pylist(), add_special_tokens=False)
        whole = pa.array([[*e.ids, end_id] for e in whole], pa.list_(pa.int32()))
        others = self._encode_by_piece(texts.filter(pa.array(~quoting)), end_id)
        place = np.where(quoting, np.cumsum(quoting) - 1, len(whole) + np.cumsum(~quoting) - 1)
        return pa.concat_arrays([whole, others]).take(pa.array(place))

    def _encode_by_piece(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        raw = memoryview(data)[int(offsets[0]) : int(offsets[-1])].tobytes() if offsets[-1] > offsets[0] else b""
        offsets = offsets - offsets[0]
        data = np.frombuffer(raw, np.uint8)

        cut = np.zeros(len(data), bool)
        kind = _KIND[data]
        cut[1:] = _CUT[kind[:-1] * np.uint8(7) + kind[1:]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        pieces, first, which = np.unique(
            fingerprints_of_runs(data, starts, ends), return_index=True, return_inverse=True
        )
        _, there = self.known.find(pieces)
        new = np.flatnonzero(~there)
        a, b = starts[first[new]], ends[first[new]]
        spaces = np.append(0, np.cumsum(kind == _SPACE))
        joined = (data[a] == 0x20) & (spaces[b] - spaces[a] == 1) & (b - a > 1) & (kind[b - 1] != _OTHER_END)
        for own, running in ((joined, True), (~joined, False)):
            found = [raw[x:y] for x, y in zip(a[own].tolist(), b[own].tolist(), strict=True)]
            ids, sizes = self._encode_joined(found) if running else self._ids([str(p, "utf-8") for p in found])
            self.known.add(pieces[new[own]], sizes, ids)

        at, _ = self.known.find(pieces)
        self.known.uses[at] += 1
        per_piece = self.known.sizes[at][which]
        flat = _gathered(self.known.ids, self.known.begins[at][which], per_piece)
        before = np.append(0, np.cumsum(per_piece))
        text_starts = before[np.searchsorted(starts, offsets)]
        if len(self.known.keys) > KEPT_PIECES:
            self.known.forget(KEPT_PIECES // 2)
        out = np.insert(flat, text_starts[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(text_starts + np.arange(len(text_starts)), pa.int32()), pa.array(out))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _encoded(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=GROUP_BYTES):
                ids = _encoder(definition).encode(part.column("text"), end_id)
                counts = pc.list_value_length(ids).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, ids], ["doc_id", "n_tokens", "ids"])

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all ``documents`` (``doc_id``, ``text``) into token files at a new ``path``.

    NULL and empty texts give a document with the end id only. Documents of equal id follow each
    other by text. An empty table gives files without rows. ``tokenizer_file`` is read here, and its
    content travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encoded(definition, end_id), "doc_id long, n_tokens long, ids array<int>")
        .write.options(**WRITE_OPTIONS)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Token files as a table: ``doc_id``, ``n_tokens``, ``ids``, and each row's ``file`` and ``row``."""
    files = spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)
    return files.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zlib import crc32

    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy().tolist()
        data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
        sums = [crc32(data[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:], strict=False)]
        columns = [*(batch.column(c) for c in ("doc_id", "n_tokens", "file", "row")), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "file", "row", "ids_crc32"])


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """From the files: each document's ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Starts need only the counts: they are summed per file, and inside each file. Files follow each other by their
    smallest ``doc_id``, whatever their names.
    """
    tokens = read_token_files(spark, path)
    all_before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        tokens.groupBy("file")
        .agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
        .select("file", F.coalesce(F.sum("total").over(all_before), F.lit(0)).alias("file_start"))
    )
    before = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("file_start") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    rows = tokens.mapInArrow(_checksums, "doc_id long, n_tokens long, file string, row long, ids_crc32 long")
    return rows.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
