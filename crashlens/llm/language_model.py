"""Score texts with a log-bilinear neural language model over word classes.

The probability of a word is that of its class after the two classes before it, times that of the
word within its class. The commonest words are classes of their own; other words share a class by
their ending. The class model is log-bilinear: position matrices turn the vectors of the context into
a prediction, whose product with each class vector, plus a bias, is the score of that class. It is
trained in numpy with noise-contrastive estimation on the class triples of all training texts. As there
are few contexts, one batch of matrix products gives the normalised log-probabilities of all of them, and
scoring a text only looks them up.

Word counts cover the whole training corpus. The commonest words travel to every task as a table of
fixed size; all other words are joined with the full counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import stored
from crashlens.llm.words import scan, slices

#: Words whose counts every task gets, words with a class of their own, and classes of word endings.
COMMON_WORDS = 1 << 16
OWN_CLASS = 94
ENDING_CLASSES = 32
#: Two more classes: 0 stands before a text, 1 is the end of a text.
CLASSES = 2 + OWN_CLASS + ENDING_CLASSES
#: Words that a task counts before it sends the counts on.
COUNTED_WORDS = 400_000


def _fold(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.int64)


def _ending_class(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of a word by its last two bytes, without regard to the case of A-Z."""
    last = _fold(data[ends - 1])
    before = np.where(ends - starts > 1, _fold(data[np.maximum(ends - 2, 0)]), 0)
    return 2 + OWN_CLASS + ((last * 256 + before) * 40503 >> 7) % ENDING_CLASSES


@dataclass
class CommonWords:
    """The commonest words by fingerprint, with counts and classes."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def classify(self, texts: pa.Array) -> tuple:
        """Words of the texts, place of each among the common words (-1: not there), and its class."""
        w = scan(texts, fold_case=True)
        at = np.searchsorted(self.hashes, w.hashes)
        at[at == len(self.hashes)] = 0
        at = np.where(self.hashes[at] == w.hashes, at, -1) if len(self.hashes) else np.full(len(w.hashes), -1)
        classes = _ending_class(w.data, w.starts, w.ends)
        own = at >= 0
        classes[own] = self.classes[at[own]]
        return w, at, classes


def _contexts(w, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and class of every token, the end of each text included, and its context's number."""
    n = len(w.first) - 1
    where = np.arange(len(classes)) + 3 * w.text_of_word() + 2
    line = np.zeros(len(classes) + 3 * n, np.int64)
    line[where] = classes
    ends = w.first[1:] + 3 * np.arange(n) + 2
    line[ends] = 1
    token = np.sort(np.concatenate([where, ends]))
    return np.repeat(np.arange(n), w.counts + 1), line[token], line[token - 2] * CLASSES + line[token - 1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            counts.update((text.as_py() or b"").lower().split())
            if len(counts) > COUNTED_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def _count_triples(common: CommonWords) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch):
                w, _, classes = common.classify(part.column("text"))
                _, own, context = _contexts(w, classes)
                np.add.at(total, context * CLASSES + own, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    return count


def train(triples: np.ndarray, size: int = 32, noise: float = 10.0, steps: int = 150, seed: int = 3) -> np.ndarray:
    """Normalised log10 probabilities of each class (columns) in each context (rows).

    ``triples`` counts (class, class, next class). Noise-contrastive estimation tells each observed class from
    ``noise`` classes drawn by frequency; as all contexts are at hand, the expected gradient over data and noise
    is taken, not a sampled one. Updates are Adam steps.
    """
    k = CLASSES
    counts = triples.reshape(k * k, k).astype(np.float32)
    used = np.flatnonzero(counts.sum(1))
    first, second = used // k, used % k
    counts = counts[used] / max(1.0, float(counts.sum()))
    often = counts.sum(0) + np.float32(1e-7)
    often /= often.sum()
    log_noise = np.log(noise * often).astype(np.float32)
    of_noise = counts.sum(1, keepdims=True) * noise * often

    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.1).astype(np.float32)

    p = {
        "words": draw(k, size),
        "far": np.eye(size, dtype=np.float32) * 0.5,
        "near": np.eye(size, dtype=np.float32),
        "next": draw(k, size),
        "bias": np.log(often).astype(np.float32),
    }
    mean = {name: np.zeros_like(v) for name, v in p.items()}
    square = {name: np.zeros_like(v) for name, v in p.items()}
    for step in range(1, steps + 1):
        far, near = p["words"][first], p["words"][second]
        predicted = far @ p["far"] + near @ p["near"]
        score = predicted @ p["next"].T + p["bias"]
        is_data = 1 / (1 + np.exp(np.clip(log_noise - score, -30, 30)))
        slope = counts * (1 - is_data) - of_noise * is_data
        back = slope @ p["next"]
        grad = {
            "next": slope.T @ predicted,
            "bias": slope.sum(0),
            "far": far.T @ back,
            "near": near.T @ back,
            "words": np.zeros_like(p["words"]),
        }
        np.add.at(grad["words"], first, back @ p["far"].T)
        np.add.at(grad["words"], second, back @ p["near"].T)
        for name, g in grad.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            m, s = mean[name] / (1 - 0.9**step), square[name] / (1 - 0.99**step)
            p[name] += np.float32(0.05 * min(1.0, 3 * (1 - step / (steps + 1)))) * m / (np.sqrt(s) + 1e-9)

    every = np.arange(k * k)
    score = (p["words"][every // k] @ p["far"] + p["words"][every % k] @ p["near"]) @ p["next"].T + p["bias"]
    score -= score.max(1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


def _score(common: CommonWords, model: np.ndarray, class_size: np.ndarray, tokens: float, end: int) -> Callable:
    """Parts of the scores that need no join, and the words whose counts are still to be joined."""
    base_size, log_class = np.log10(tokens), np.log10(class_size)
    log_count = np.log10(common.counts + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w, at, classes = common.classify(part.column("text"))
                text, own, context = _contexts(w, classes)
                n = part.num_rows
                word_text, known = w.text_of_word(), at >= 0
                counted = np.bincount(word_text[known], log_count[at[known]], n) + np.log10(end + 1.0)
                size = np.bincount(text, minlength=n)
                base = counted - size * base_size
                value = counted + np.bincount(text, model[context, own] - log_class[own], n)
                rare = np.flatnonzero(~known)
                data = w.data.tobytes()
                spans = zip(w.starts[rare].tolist(), w.ends[rare].tolist(), strict=True)
                words = pa.array([data[a:b].lower() for a, b in spans], pa.binary())
                offsets = np.searchsorted(word_text[rare], np.arange(n + 1)).astype(np.int32)
                columns = [
                    part.column("doc_id"),
                    part.column("row_key"),
                    pa.array(size),
                    pa.array(np.bincount(word_text[known], minlength=n) + int(end > 0)),
                    pa.array(base),
                    pa.array(value),
                    pa.ListArray.from_arrays(pa.array(offsets), words),
                ]
                names = ["doc_id", "row_key", "n_tokens", "n_known", "base_score", "score", "rare"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return score


def _class_of_words(common: CommonWords) -> Callable:
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, classes = common.classify(batch.column("word"))
            yield pa.RecordBatch.from_arrays([pa.array(classes), batch.column("n")], ["class", "n"])

    return sizes


def score_texts(documents: DataFrame, held_out: str) -> DataFrame:
    """Score all texts with a model of those for which the SQL condition ``held_out`` is false.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under add-one smoothed word counts) and
    ``score`` (under the neural model). A-Z is lower-cased; NULL and empty texts have the end only. Without any
    training texts every word is unknown.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), "text", F.expr(held_out).alias("held_out"), F.xxhash64("doc_id", "text").alias("row_key")
    )
    training = texts.where("not coalesce(held_out, false)").select("text")
    counts = training.mapInArrow(_count_words, "word binary, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    end = training.count()
    train_tokens, distinct = total["n"] + end, total["v"] + int(end > 0)

    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().combine_chunks()
    words = scan(top["word"].combine_chunks(), fold_case=True) if len(top) else scan(pa.array([], pa.binary()))
    classes = _ending_class(words.data, words.starts, words.ends)
    classes[:OWN_CLASS] = 2 + np.arange(min(OWN_CLASS, len(classes)))
    order = np.argsort(words.hashes)
    common = CommonWords(words.hashes[order], top["n"].to_numpy()[order].astype(np.int64), classes[order])

    sizes = counts.mapInArrow(_class_of_words(common), "class long, n long").groupBy("class")
    class_size = np.ones(CLASSES)
    for row in sizes.agg((F.sum("n") + F.count("*")).alias("n")).collect():
        class_size[row["class"]] += row["n"]
    class_size[1] = end + 1.0
    triples = training.mapInArrow(_count_triples(common), "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    rows = triples.toArrow()
    seen = np.zeros(CLASSES**3, np.int64)
    seen[rows["triple"].to_numpy()] = rows["n"].to_numpy()
    model = train(seen)

    schema = "doc_id long, row_key long, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    scored = texts.select("doc_id", "row_key", "text").mapInArrow(
        _score(common, model, class_size, train_tokens + distinct + 1.0, end), schema
    )
    scored = stored(scored, "scores")
    # equal rows share a key, so the sums of a key are shared out among its rows
    rare = (
        scored.select("row_key", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row_key")
        .agg(F.count("*").alias("all"), F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("log"))
    )
    share = F.coalesce(F.size("rare") / F.col("all"), F.lit(0.0))
    log, known = F.coalesce("log", F.lit(0.0)) * share, F.coalesce("known", F.lit(0)) * share
    return scored.join(rare, "row_key", "left").select(
        "doc_id",
        F.expr(held_out).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.round(known)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + log).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )
