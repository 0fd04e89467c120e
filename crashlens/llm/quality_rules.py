"""Learn readable quality rules from labelled documents and apply them as Spark conditions.

Statistics of each text (length, symbols, repeated lines and passages) are computed over all
documents. Sequential covering then learns an ordered list of rules from the labelled ones: a rule
is a conjunction of thresholds, grown by purity on one part of the labels, pruned on the
rest and kept only if it is precise there; the rows it covers are set aside for the next rule.

One statistic is learned itself: the words that almost only toxic documents have, of which each text is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.llm.frames import stored
from crashlens.llm.words import ALPHANUMERIC, SPACED, fingerprints_of_runs, mixed, scan, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits", "n_capitals", "n_marks", "n_toxic_words")

#: What rules may test; each is a ratio or count that doesn't depend on the size of the corpus.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "toxic_words": "double(n_toxic_words)",
}

#: Toxic words stand in this many labelled documents at least, of which this share is toxic; so many words at most.
TOXIC_DOCUMENTS, TOXIC_SHARE, TOXIC_WORDS = 5, 0.9, 4096

#: Rejected whatever the rules say: under 20 words, or over 30% of the words in repeated passages.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

REPEAT_WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARKS = SPACED & ~ALPHANUMERIC & (np.arange(256) > 0x20)
_WORD_CHARS = SPACED & ((np.arange(256) & 0xC0) != 0x80)


def _count(texts: pa.Array, toxic: np.ndarray) -> list[np.ndarray]:
    """The ``COUNTS`` of each text. ``toxic`` holds the fingerprints of toxic words, sorted."""
    w = scan(texts)
    n = len(texts)
    owner = w.text_of_word()

    # words inside windows that occur twice or more in their text
    at, windows = w.windows(REPEAT_WINDOW)
    keys = mixed(windows ^ mixed(owner[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    depth = np.zeros(len(owner) + 1, np.int64)
    depth[at[twice]] += 1
    depth[at[twice] + REPEAT_WINDOW] -= 1
    repeated = np.bincount(owner[np.cumsum(depth)[:-1] > 0], minlength=n)

    # lines with a word, and those equal to an earlier one
    breaks = np.flatnonzero(w.data == 0x0A)
    begins = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, w.offsets[1:]]))
    first = np.searchsorted(w.starts, begins)
    filled = np.searchsorted(w.starts, ends) > first
    line_owner = owner[first[filled]]
    keys = fingerprints_of_runs(w.data, begins[filled], ends[filled]) ^ mixed(line_owner.astype(np.uint64))
    lines = np.bincount(line_owner, minlength=n)
    distinct_lines = np.bincount(line_owner[np.unique(keys, return_index=True)[1]], minlength=n)
    return [
        w.counts,
        w.per_text(_WORD_CHARS[w.data]),
        w.per_text(_SYMBOLS[w.data]),
        lines - distinct_lines,
        repeated,
        lines,
        w.per_text(_DIGITS[w.data]),
        w.per_text(_CAPITALS[w.data]),
        w.per_text(_MARKS[w.data]),
        _toxic_words(texts, toxic),
    ]


def _toxic_words(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    if not len(toxic):
        return np.zeros(len(texts), np.int64)
    w = scan(texts, ALPHANUMERIC, fold_case=True)
    found = toxic[np.minimum(np.searchsorted(toxic, w.hashes), len(toxic) - 1)] == w.hashes
    return np.bincount(w.text_of_word()[found], minlength=len(texts))


def text_statistics(documents: DataFrame, toxic: np.ndarray, *carried: str) -> DataFrame:
    """``doc_id``, the counts of each whole text and the ``carried`` columns, one row per input row.

    NULL and empty texts count 0.
    """

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = [pa.array(c.astype(np.int64)) for c in _count(part.column("text"), toxic)]
                others = [part.column(c) for c in carried]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *others], ["doc_id", *COUNTS, *carried])

    texts = documents.select(F.col("doc_id").cast("long"), "text", *carried)
    numbers = [StructField(c, LongType()) for c in ("doc_id", *COUNTS)]
    return texts.mapInArrow(statistics, StructType([*numbers, *(texts.schema[c] for c in carried)]))


def _documents_per_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            w = scan(part.column("text"), ALPHANUMERIC, fold_case=True)
            pairs = np.unique(np.stack([w.hashes, w.text_of_word().astype(np.uint64)]), axis=1)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[pairs[1].astype(np.int64)]
            words, which, n = np.unique(pairs[0], return_inverse=True, return_counts=True)
            columns = [words.view(np.int64), n, np.bincount(which, toxic, len(words)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "toxic"])


def toxic_words(labelled: DataFrame) -> np.ndarray:
    """Fingerprints of the words that almost only documents labelled ``toxic`` have, sorted.

    The commonest come first where there are more than ``TOXIC_WORDS``, as the table is part of the model.
    """
    texts = labelled.where("toxic is not null").select("toxic", "text")
    words = texts.mapInArrow(_documents_per_word, "word long, n long, toxic long")
    words = words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    typical = words.where((F.col("toxic") >= TOXIC_DOCUMENTS) & (F.col("toxic") >= TOXIC_SHARE * F.col("n")))
    found = typical.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds: (feature, above or below, value). Documents that meet it are poor."""

    tests: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        """The rule as a SQL condition over the text statistics."""
        return " AND ".join(f"({FEATURES[name]}) {sign} {value!r}D" for name, sign, value in self.tests)

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        """Rows of a table of features that meet the rule."""
        out = np.ones(len(next(iter(x.values()))), bool)
        for name, sign, value in self.tests:
            out &= x[name] >= value if sign == ">=" else x[name] < value
        return out


def _precision(hit: np.ndarray, poor: np.ndarray) -> float:
    """Share of poor rows among those hit, shrunk so that a few rows prove little."""
    return float((hit & poor).sum() / (hit.sum() + 0.5))


def _purity(poor: np.ndarray, n: np.ndarray, prior: float) -> np.ndarray:
    """Share of poor rows, as if two more rows had the share ``prior``: larger groups prove more."""
    return (poor + 2 * prior) / (n + 2)


def _best_threshold(values: np.ndarray, poor: np.ndarray, prior: float) -> tuple[float, str, float]:
    """Purity, sign and value of the threshold that tells poor rows from others best."""
    order = np.argsort(values)
    values, poor = values[order], poor[order]
    n, p = np.arange(1, len(values)), np.cumsum(poor)[:-1]
    cuts = np.flatnonzero(values[1:] > values[:-1])
    best = (0.0, "", 0.0)
    for sign, inside, hit in (("<", n, p), (">=", len(values) - n, poor.sum() - p)):
        purity = _purity(hit[cuts], inside[cuts], prior)
        if len(cuts) and purity.max() > best[0]:
            cut = cuts[purity.argmax()]
            best = (float(purity.max()), sign, float((values[cut] + values[cut + 1]) / 2))
    return best


def _grow(x: dict[str, np.ndarray], poor: np.ndarray, left: np.ndarray, most_tests: int) -> Rule:
    """Add the threshold that gives the purest rows until only poor ones are covered."""
    tests: tuple[tuple[str, str, float], ...] = ()
    covered, prior = left.copy(), float(poor[left].mean())
    while len(tests) < most_tests and (covered & ~poor).any():
        found = {name: _best_threshold(values[covered], poor[covered], prior) for name, values in x.items()}
        name = max(found, key=lambda n: found[n][0])
        purity, sign, value = found[name]
        if purity <= _purity(poor[covered].sum(), covered.sum(), prior):
            break
        tests = (*tests, (name, sign, value))
        covered &= Rule(tests[-1:]).covers(x)
    return Rule(tests)


def learn_rules(
    x: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.93, most_rules: int = 16, most_tests: int = 4
) -> list[Rule]:
    """An ordered list of rules for poor rows; none if the labels allow no precise rule."""
    rules: list[Rule] = []
    part = np.arange(len(poor)) % 3
    grow_on, prune_on = part != 0, part == 0
    left = np.ones(len(poor), bool)
    for _ in range(2 * most_rules):
        if len(rules) == most_rules or not (left & grow_on & poor).any():
            break
        rule = _grow(x, poor, left & grow_on, most_tests)
        shorter = [Rule(rule.tests[:k]) for k in range(1, len(rule.tests) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _precision(r.covers(x) & left & prune_on, poor))
        hit = rule.covers(x) & left
        unseen = hit & prune_on
        # few labels prove a rule together, but it must also hold on those that it was not grown on
        if _precision(hit, poor) >= least_precision and unseen.any() and (unseen & poor).sum() >= least_precision * unseen.sum():
            rules.append(rule)
        left &= ~hit
    return rules


def labelled_sample(labels: DataFrame, most_labelled: int) -> DataFrame:
    """``doc_id``, ``poor`` and ``toxic`` of at most ``most_labelled`` labels, those with the lowest hashes of the id.

    A document is poor if its ``quality`` is 0 or it is toxic, and good if its ``quality`` is 1. Labels need ``quality``; ``toxic`` may be missing.
    """
    toxic = F.col("toxic").cast("int") if "toxic" in labels.columns else F.lit(None).cast("int")
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), toxic.alias("toxic"))
    # toxic or not, a document of unknown quality is no example of a good one
    known = known.where("doc_id is not null and (quality in (0, 1) or toxic = 1)")
    poor = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = known.groupBy("doc_id").agg(F.max(poor).alias("poor"), F.max(F.col("toxic") == 1).alias("toxic"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)


def rules_from_labels(statistics: DataFrame) -> list[Rule]:
    """Learn rules from the statistics of ``poor`` and good documents; those that fail the base condition need none."""
    sample = (
        statistics.where(f"not ({BASE_FAILED})")
        .selectExpr("doc_id", "poor", *(f"{sql} as {name}" for name, sql in FEATURES.items()))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .toArrow()
    )
    x = {name: sample[name].to_numpy() for name in FEATURES}
    return learn_rules(x, sample["poor"].to_numpy().astype(bool))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered condition: false for documents that a rule rejects."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(F.expr(rule.sql()), F.lit(False))
    return out.otherwise(F.lit(True))


def judge_quality(documents: DataFrame, labels: DataFrame, *carried: str, most_labelled: int = 50_000) -> DataFrame:
    """Statistics of each document, ``carried`` columns, ``base_failed`` and ``kept``, one row per input row.

    Rules and toxic words are learned from at most ``most_labelled`` labels; that bound is for fitting only. Labels may
    be missing, NULL or repeated (the worst counts); without any, only the base condition rejects. All documents are
    then judged in one pass, without a shuffle.
    """
    sample = F.broadcast(labelled_sample(labels, most_labelled))
    labelled = documents.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id").dropDuplicates(["doc_id"])
    labelled = stored(labelled, "labelled-documents")
    toxic = toxic_words(labelled)
    rules = rules_from_labels(text_statistics(labelled, toxic, "poor"))
    return (
        text_statistics(documents, toxic, *carried)
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", ~F.col("base_failed") & verdict(rules))
    )
