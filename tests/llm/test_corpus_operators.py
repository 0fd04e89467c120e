"""Corpus operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import (
    chat,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    sparse_suffixes,
    token_files,
)
from crashlens.llm.words import scan

SCHEMA = "doc_id long, text string, source string, size string, copies int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Random words with exact and near copies, shared passages, repeated lines, empty and long texts."""
    rng = np.random.default_rng(5)
    names = [f"w{i}é" if i % 9 == 0 else f"word{i}" for i in range(400)]

    def words(n: int) -> list[str]:
        return [names[i] for i in rng.integers(0, len(names), n)]

    texts: dict[int, str | None] = {i: " ".join(words(int(rng.integers(20, 160)))) for i in range(40)}
    passage = " ".join(words(70))
    for i in range(40, 48):
        texts[i] = " ".join(words(30)) + "\n" + passage + "\t" + " ".join(words(30))
    base = words(120)
    for i in range(48, 60):
        changed = list(base)
        changed[int(rng.integers(0, 120))] = "Changed"
        texts[i] = " ".join(changed)
    texts |= {60: texts[3], 61: None, 62: "", 63: " \n\t ", 64: "One two", 65: "one TWO", 66: "same " * 90}
    texts[67] = " ".join(words(20_000))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "other", 5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_are_the_components_of_all_similar_pairs(documents, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {
        i: (root[i], len(sets[i]), root[i] == i) for i in sets
    }
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_blocks_split_large_candidate_groups(documents, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()} == whole


def test_similar_sets_with_only_frequent_values_are_candidates(spark, monkeypatch):
    """Each value belongs to a quarter of all sets; two sets far apart agree in 45 of 64."""
    monkeypatch.setattr(near_duplicates, "LIST_MEMBERS", 20)
    n = 400
    values = np.random.default_rng(8).integers(0, 4, (n, near_duplicates.COORDINATES))
    values[n - 5, :45] = values[5, :45]
    keys = values + 10 * np.arange(near_duplicates.COORDINATES)
    rows = pa.table({"doc_id": np.arange(n), "keys": keys.tolist(), "sketch": [v.astype(np.uint8).tobytes() for v in values]})
    posted = near_duplicates._posted(spark.createDataFrame(rows)).orderBy("key", "doc_id").toArrow()
    links = pa.Table.from_batches(near_duplicates._candidates(iter(posted.to_batches(max_chunksize=10)))).to_pylist()
    assert {"a": 5, "b": n - 5} in links


@pytest.mark.parametrize("most", [2_000_000, 500])
def test_repeated_passages_are_removed_after_their_first_place(documents, texts, most):
    seen, want = set(), {}
    for i in sorted(texts):
        w = (texts[i] or "").split()
        gone = set()
        for k in range(len(w) - 19):
            if tuple(w[k : k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k : k + 20]))
        want[i] = (len(w), " ".join(x for k, x in enumerate(w) if k not in gone))
    left = repeated_passages.remove_repeated_passages(documents, most=most).collect()
    assert {r.doc_id: (r.n_words, r.kept_text) for r in left} == want


def repeated_places(texts):
    """Every word place inside a window of 50 words that occurs twice or more."""
    places = defaultdict(set)
    for i, t in texts.items():
        w = (t or "").split()
        for k in range(len(w) - 49):
            places[tuple(w[k : k + 50])].add((i, k))
    return {(i, x) for found in places.values() if len(found) > 1 for i, k in found for x in range(k, k + 50)}


def test_shared_passages_cover_every_repeated_window(documents, texts, nothing):
    rows = sparse_suffixes.shared_passages(documents).collect()
    assert {(r.doc_id, x) for r in rows for x in range(r.start, r.end)} == repeated_places(texts)
    assert sparse_suffixes.shared_passages(nothing).count() == 0


def test_shared_passages_of_many_partly_equal_texts(spark):
    """Pieces of one text that overlap by chance, and two words said over and over."""
    rng = np.random.default_rng(3)
    base = [f"b{i}" for i in range(100)]
    texts = {}
    for i in range(300):
        before, after = rng.integers(5, 46, 2)
        around = [f"x{i}y{k}" for k in range(40)]
        texts[i] = " ".join([*around[:20], *base[50 - before : 50 + after], *around[20:]])
    texts |= {300: "again " + "and again " * 400 + "end", 301: "now and again " + "and again " * 30}
    rows = sparse_suffixes.shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {(r.doc_id, x) for r in rows.collect() for x in range(r.start, r.end)} == repeated_places(texts)


def test_stretches_around_frequent_words_are_all_compared(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(sparse_suffixes, "GROUP_ROWS", 2)
    rows = sparse_suffixes.shared_passages(documents).collect()
    assert {(r.doc_id, x) for r in rows for x in range(r.start, r.end)} == repeated_places(texts)


def test_passage_before_a_very_frequent_line_is_found(spark):
    """70,000 texts hold one line; two of them share the words before it and go on differently."""
    rng = np.random.default_rng(6)
    names = np.array([f"{a}{b}" for a in "bcdfghklmnprst" for b in "aeiou"])
    lines = [" ".join(x) for x in names[rng.integers(0, len(names), (100_000, 10))]]
    line = lines[int(np.argmin(scan(pa.array(lines)).whole()))]
    before = [" ".join(x) for x in names[rng.integers(0, len(names), (70_000, 40))]]
    before[1] = before[0]
    after = ["aaa", "zzz", *names[rng.integers(0, len(names), 69_998)]]
    rows = [(i, f"{a} {line} {b}") for i, (a, b) in enumerate(zip(before, after, strict=True))]
    found = sparse_suffixes.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(0, 0, 50), (1, 0, 50)]


def test_benchmark_passages_are_found_however_full_the_bit_table_is(spark, documents, texts, nothing, monkeypatch):
    items = {"7": (texts[5] or "")[:300].upper(), "12": "ONE, two!", "x": None, "9": texts[40]}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    fold = lambda t: split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))  # A-Z only
    windows = defaultdict(set)
    for item, t in items.items():
        w = fold(t)
        for k in range(max(len(w) - 10, 0) + 1) if w else ():
            windows[tuple(w[k : k + 10])].add(item)
    want = {}
    for i, t in texts.items():
        w, hit, names = fold(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= found
        want[i] = (len(w), sorted(hit), sorted(names))
    rows = decontamination.find_benchmark_passages(documents, table).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in rows} == want
    with monkeypatch.context() as m:
        m.setattr(decontamination, "_bit_table", lambda shingles: np.full(4096, 255, np.uint8))
        rows = decontamination.find_benchmark_passages(documents.union(documents), table).collect()
    assert len(rows) == 2 * len(want)
    assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in rows} == want
    empty = decontamination.find_benchmark_passages(documents, table.limit(0)).where("size(hit_words) > 0")
    assert empty.count() == 0
    assert decontamination.find_benchmark_passages(nothing, table).count() == 0


def test_token_files_round_trip(spark, documents, texts, nothing, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, file, end_id=2)
    found = {r.doc_id: r for r in token_files.describe_token_files(spark, path).collect()}
    ids = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i in sorted(texts):
        want = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert ids[i] == want
        crc = zlib.crc32(np.array(want, "<u4").tobytes())
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(want), crc)
        start += len(want)
    token_files.write_token_files(nothing, str(tmp_path / "none"), file, end_id=2)
    assert token_files.describe_token_files(spark, str(tmp_path / "none")).count() == 0


def test_forgotten_pieces_are_encoded_again(texts, monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    monkeypatch.setattr(token_files, "KEPT_PIECES", 50)
    encoder, tokenizer = token_files.PieceEncoder(definition), Tokenizer.from_str(definition)
    for text in [*list(texts.values())[:20], *list(texts.values())[:20]]:
        assert encoder.encode(pa.array([text]), 2).to_pylist() == [[*tokenizer.encode(text, add_special_tokens=False).ids, 2]]
        assert len(encoder.known.keys) <= 50


def test_token_files_follow_each_other_by_document_not_by_name(spark, tmp_path):
    schema = "doc_id long, n_tokens long, ids array<int>"
    rows = {"part-10.parquet": [(3, 2, [7, 2])], "part-9.parquet": [(5, 1, [2])], "part-100.parquet": [(1, 3, [4, 5, 2]), (2, 1, [2])]}
    (tmp_path / "all").mkdir()
    for name, own in rows.items():
        spark.createDataFrame(own, schema).coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("*.parquet")).rename(tmp_path / "all" / name)
    found = token_files.describe_token_files(spark, str(tmp_path / "all")).collect()
    assert {r.doc_id: r.start for r in found} == {1: 0, 2: 3, 3: 4, 5: 6}


def test_quoted_control_tokens_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    # made-up texts that quote a control token
    texts = ["see <|endoftext|> here", None, "plain  text", " <|endoftext|>", "<|endof", "text|>", "", "a  <|endoftext|>\n\nb"]
    found = token_files.PieceEncoder(definition).encode(pa.array(texts), 2).to_pylist()
    tokenizer = Tokenizer.from_str(definition)
    assert found == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert 50256 in found[0]


def test_mix_takes_about_the_target_of_each_source(documents, texts, nothing):
    rows = mixing.mix_sources(documents).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or ""))
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r["size"]
        assert r.target <= 3 * r.source_size + 1e-6
    assert rows and sorted(rows, key=str) == sorted(mixing.mix_sources(documents).collect(), key=str)
    assert mixing.take_copies(mixing.mix_sources(documents)).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_full_sources_pass_their_share_on(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 120, "c": 60})


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    pairs = [("red", "apple"), ("blue", "river"), ("old", "house"), ("cold", "winter")]
    rows = [(i, " ".join(" ".join(pairs[j]) for j in rng.integers(0, 4, 60))) for i in range(80)] + [(80, None), (81, "New")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_texts(documents, "doc_id % 5 = 0").collect()
    tokens = {i: [*(t or "").lower().encode().split(), None] for i, t in rows}
    counts = Counter(x for i, t in tokens.items() if i % 5 for x in t)
    size = sum(counts.values()) + len(counts) + 1
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[x] > 0 for x in own))
        assert r.base_score == pytest.approx(sum(np.log10((counts[x] + 1) / size) for x in own))
    held_out = [r for r in scored if r.held_out]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_class_probabilities_sum_to_one():
    triples = np.zeros(language_model.CLASSES**3, np.int64)
    triples[np.random.default_rng(1).integers(0, len(triples), 5000)] = 3
    assert np.allclose((10.0 ** language_model.train(triples, steps=20)).sum(1), 1, atol=1e-3)


def test_secrets_by_form_and_by_novelty(spark):
    # all credentials here are made up for the test
    key = "9fQ2xLr7VbTz0KpWm4Ys"
    rows = [
        (1, f"é password = 'hunter2-hunter2' and AKIA{'Z' * 12}"),
        (2, "0123456789abcdef" * 2 + " token: short"),
        (3, f"the signature header is {key} here"),
        (4, "the signature header is configuration_parameter_2 here"),
        (5, None),
    ]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].spans == "assign:2:29,access:35:51" and (found[1].n_assign, found[1].n_access) == (1, 1)
    assert found[2].spans == "hex:0:32" and found[2].n_assign == 0
    assert found[3].spans == f"novel:24:{24 + len(key)}"
    assert found[4].spans == found[5].spans == ""
    assert found[5].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_copies_of_a_secret_do_not_hide_each_other():
    # a credential made up for the test
    key = "9fQ2xLr7VbTz0KpWm4Ys"
    text = f"the signature header is {key} here\nand the signature {key} again"
    assert secret_scan.novel_spans(text, secret_scan.Novelty(), []) == [(24, 44, "novel"), (68, 88, "novel")]


def test_every_long_string_near_a_sensitive_word_is_measured():
    # a credential made up for the test
    key = "9fQ2xLr7VbTz0KpWm4Ys"
    for before in ("Authorization: Bearer ", "auth configuration_parameter_2 ", "AUTH_KEY="):
        found = secret_scan.novel_spans(before + key, secret_scan.Novelty(), [])
        assert found == [(len(before), len(before) + len(key), "novel")]
    assert secret_scan.novel_spans("auth\n" + key, secret_scan.Novelty(), []) == []


def test_rules_learned_from_labels_reject_poor_texts(spark, nothing):
    rng = np.random.default_rng(4)
    words = [f"plain{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        poor = i % 3 == 0
        rows.append((i, " ".join(words[j] + "$$$" * poor for j in rng.integers(0, 300, 60))))
        labels.append((i, None if i % 50 == 7 else int(not poor)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_rules.judge_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert all(r.kept == (r.doc_id % 3 != 0) for r in judged.collect())
    unlabelled = quality_rules.judge_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert unlabelled.where("not kept").count() == 0
    assert quality_rules.judge_quality(nothing, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_chats_of_every_layout_are_formatted_reversibly(spark):
    # made-up turns that imitate control strings
    said, answer = r"a <|end|> <\|turn|> b", r"<|learn|> \<|"
    layouts = [
        ([(1, 1, "assistant", answer), (1, 0, "user", said)], "conv_id long, turn int, role string, text string"),
        ([(1, [("user", said), ("assistant", answer)])], "conv_id long, messages array<struct<role: string, content: string>>"),
        ([(1, [("human", said), ("gpt", answer)])], "conv_id long, conversations array<struct<`from`: string, value: string>>"),
        ([(1, said, "", answer, 5)], "conv_id long, instruction string, input string, output string, extra int"),
        ([(1, said, answer)], "conv_id long, prompt string, response string"),
    ]
    results = set()
    for rows, schema in layouts:
        turns = chat.canonical_turns(spark.createDataFrame(rows, schema))
        row = chat.format_chats(turns).select("formatted", chat.read_turns(F.col("formatted")).alias("turns")).first()
        assert [(t.role, t.learned, t.text) for t in row.turns] == [("user", False, said), ("assistant", True, answer)]
        results.add(row.formatted)
    assert len(results) == 1
    odd = spark.createDataFrame([(2, None, None, None), (2, 300, "user", "x"), (2, 300, "user", "x")], layouts[0][1])
    digest = chat.chat_digests(odd).first()
    assert (digest.n_turns, digest.loss_chars) == (3, 0)
    with pytest.raises(ValueError):
        chat.layout_of(spark.createDataFrame([], "a int").schema)


def test_rows_without_ids_and_repeated_rows_are_kept(spark, tmp_path):
    text = " ".join(f"term{i}" for i in range(80))
    rows = [(None, text, None), (None, None, None), (4, text, "s"), (4, text, "s"), (5, text + " more", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(None, 1), (4, 0), (4, None)], "doc_id long, quality int")
    items = spark.createDataFrame([(None, text), (1, text)], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, str(tmp_path / "t"), file, end_id=2)
    results = [
        near_duplicates.near_duplicate_groups(documents),
        repeated_passages.remove_repeated_passages(documents),
        decontamination.find_benchmark_passages(documents, items),
        quality_rules.judge_quality(documents, labels),
        secret_scan.scan_secrets(documents),
        mixing.mix_sources(documents),
        language_model.score_texts(documents, "doc_id = 5"),
        token_files.describe_token_files(spark, str(tmp_path / "t")),
    ]
    assert [len(r.collect()) for r in results] == [len(rows)] * len(results)
    assert {r.doc_id for r in sparse_suffixes.shared_passages(documents).collect()} == {-1, 4, 5}


def test_repeated_rows_keep_their_passages_in_any_partitioning(spark):
    text = " ".join(f"term{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (None, "new " + text), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        found = repeated_passages.remove_repeated_passages(documents.repartition(parts)).collect()
        left = sorted((r.doc_id or 0, len(r.kept_text.split())) for r in found)
        # without an id: nothing, and a new word before the passage
        assert left == [(0, 0), (0, 0), (0, 1), (1, 80), (1, 80), (2, 1)]


def test_random_letters_are_secrets_and_names_are_not():
    novelty = secret_scan.Novelty()
    rng = np.random.default_rng(6)
    # made-up keys and a made-up request
    keys = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), 32)) for _ in range(50)]
    found = [secret_scan.novel_spans(f"Authorization: Bearer {k}\n", novelty, []) for k in keys]
    assert found == [[(22, 54, "novel")]] * 50
    for name in ("AuthenticationServiceProvider", "signature_verification_algorithm", "getAccessTokenFromRequestHeader"):
        assert secret_scan.novel_spans(f"the token is read by {name}\n", novelty, []) == []


def test_known_spans_hide_only_what_they_overlap():
    # made-up keys
    rng = np.random.default_rng(2)
    text = "".join(f"auth {''.join(rng.choice(list('abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMN23456789'), 30))}\n" for _ in range(12))
    everything = secret_scan.novel_spans(text, secret_scan.Novelty(), [])
    known = [(*span[:2], "hex") for span in everything[::3]]
    assert len(everything) > 6
    assert secret_scan.novel_spans(text, secret_scan.Novelty(), known) == [s for i, s in enumerate(everything) if i % 3]


def test_toxic_documents_are_rejected_by_words_learned_from_labels(spark):
    rng = np.random.default_rng(9)
    words = [f"plain{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        own = [words[j] for j in rng.integers(0, 300, 60)]
        if i % 9 == 0:
            own[3], own[20] = "Vile,", "vile"  # stands for an insult
        rows.append((i, " ".join(own)))
        if i % 2:
            labels.append((i, 1, int(i % 9 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_rules.judge_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 900, 9))


def test_text_statistics_equal_plain_counts(spark, documents, texts):
    found = {r.doc_id: r for r in quality_rules.text_statistics(documents, np.zeros(0, np.uint64)).collect()}
    for i, t in texts.items():
        text = t or ""
        w = WORD.findall(text)
        places = defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k : k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
