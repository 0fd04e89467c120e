"""Vector clusters, exact copies and moved middles against brute force, through the jobs over a folder."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from crashlens.llm import centroid_clusters, exact_duplicates, jobs, middle_filling

SCHEMA = "doc_id long, text string, kept string, output int, size long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies that differ in white space, markers, odd white space and a very long text."""
    rng = np.random.default_rng(11)
    words = ["naïve", "over", "日本", "<P", "S>", "x<", "M>", "and", "\x85", "a b"]
    gaps = [" ", "  ", "\n", "\t ", "\x0b"]
    texts = {}
    for i in range(300):
        n = int(rng.integers(1, 40))
        texts[i] = "".join(words[a] + gaps[b] for a, b in zip(rng.integers(0, 10, n), rng.integers(0, 5, n), strict=True))
    texts |= {i: "one more  copy" + " " * (i % 7) for i in range(300, 420)}
    texts |= {420: None, 421: "", 422: " \n ", 423: " lead", 424: "has <P> inside", 425: "<M>", 426: "<S", 427: "word"}
    texts[428] = "long text " * 60_000
    texts[-5] = texts[10]
    return texts


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "other", 3, None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_one_text_of_each_group_of_copies_stays(spark, folder, texts, monkeypatch):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = set()
    for content, members in groups.items():
        keep = min(members)[1]
        want |= {(i, keep, len(members), i == keep, sha(content)) for _, i in members}
    rows = jobs.exact_copies(spark, folder).collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == want

    # tasks that hold little, and a few salted digests among others that are not
    monkeypatch.setattr(exact_duplicates, "LOCAL_BYTES", 60)
    monkeypatch.setattr(exact_duplicates, "SALTED_SHARE", 1 / 50)
    monkeypatch.setattr(exact_duplicates, "SALTS", 3)
    assert {tuple(r) for r in jobs.exact_copies(spark, folder).collect()} == want


def test_repeated_rows_keep_one_copy(spark):
    rows = [(4, "a b"), (4, "a b"), (None, "a b"), (None, None), (None, "")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows * 3, "doc_id long, text string").repartition(4))
    found = found.collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(4, 9), (None, 6)}
    assert sorted(str(r.doc_id) for r in found if r.kept) == ["4", "None"] and len(found) == 15
    empty = exact_duplicates.exact_duplicates(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0


def rearranged(i: int | None, text: str) -> tuple:
    """One text by the rule, character by character."""
    h = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    before, middle, after = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return i, len(units), "plain", None, None, sha(text), sha(text)
    if h4 % 100 < 80:
        form, out = "spm", f"<S>{after}<P>{before}<M>{middle}"
    else:
        form, out = "psm", f"<P>{before}<S>{after}<M>{middle}"
    return i, len(units), form, len(before), len(middle), sha(out), sha(text)


def test_middles_move_and_come_back(spark, folder, texts):
    rows = {tuple(r) for r in jobs.middles_moved(spark, folder).collect()}
    assert rows == {rearranged(i, t or "") for i, t in texts.items()}
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}


def test_middles_of_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d"), (3, " e f "), (3, " e f "), (3, None)]
    moved = middle_filling.restore_texts(middle_filling.move_middles(spark.createDataFrame(rows, "doc_id long, text string"), rate=100))
    assert sorted((str(r.doc_id), r.restored) for r in moved.collect()) == [("3", ""), ("3", " e f "), ("3", " e f "), ("None", "a b c d")]
    assert middle_filling.restore_texts(middle_filling.move_middles(spark.createDataFrame([], SCHEMA))).count() == 0


def clusters(points: dict[int, list[int]], k: int = 16, rounds: int = 3) -> set[tuple]:
    """Lloyd's algorithm in plain integers."""
    order = sorted(points, key=lambda i: sha(f"1:{i}"))
    centroids = [points[i] for i in order[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for p in points.values():
            members[nearest(p)[1]].append(p)
        for j, own in members.items():
            centroids[j] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = {i: nearest(p) for i, p in points.items()}
    own = defaultdict(int)
    for d, j in found.values():
        own[j] += d
    return {(i, j, d, own[j], sum(own.values()), sha(",".join(map(str, centroids[j])))) for i, (d, j) in found.items()}


@pytest.mark.parametrize("n", [400, 5, 0])
def test_clusters_are_those_of_plain_integers(spark, tmp_path, monkeypatch, n):
    monkeypatch.setattr(centroid_clusters, "PACK_VECTORS", 30)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(i % 5, 2, 64).astype(np.float32).tolist() for i in range(n)}
    vectors |= {i: vectors[i - 20] for i in range(40, n, 7)}
    odd = [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [0.5] * 65)]
    odd += [(1004 + i, [0.5] * 63 + [x]) for i, x in enumerate([None, math.nan, math.inf, -math.inf])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    table.selectExpr("*", "1 cluster", "'x' point").repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = jobs.vector_clusters(spark, str(tmp_path)).collect()
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    assert len(rows) == n and {tuple(r) for r in rows} == (clusters(points) if n else set())


def test_clusters_of_repeated_rows_missing_ids_and_huge_numbers(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3e38, -3e38]), (2, [-5.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = centroid_clusters.cluster_vectors(table, clusters=4, dimensions=2).collect()
    assert len(found) == 4 and {r.distance for r in found} == {0}
