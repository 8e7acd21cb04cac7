"""The training-data operators on small invented rows, against brute force,
exact round trips and held-out labels."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm import (line_dedup, packing, piece_transducer, quality, shingle_join,
                           suffix_model, token_files, top_k_search, url_filter, vector_dedup)
from frostline.llm.components import connected_components
from frostline.session import RELEASE_CONF, shuffles_released

WORDS = "ab cd ef gh ij kl mn op qr st uv wx yz aa bb cc dd ee ff gg hh ii jj kk".split()
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, score string"  # the last clashes with result columns


def _texts() -> list[tuple]:
    """Invented documents: plain, near copies, exact copies and odd rows."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base = [text(60) for _ in range(12)]
    near = [" ".join([*b.split()[:30], "Changed", *b.split()[31:]]) for b in base[:5]]
    odd = [None, "", "  \t\n", "one", "ONE", "two words", text(6000), base[0], "it's 42% <|endoftext|> é́ 日本"]
    return [(i, t, "x") for i, t in enumerate(base + near + odd)] + [(None, "no id", None), (3, base[3], "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokens(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids + [2]


def test_components(spark):
    links = [(1, 2), (3, 2), (9, 8), (5, 5), (None, 1), (2, 1), *[(i, i + 1) for i in range(20, 60)]]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8, **{i: 20 for i in range(20, 61)}}


def test_token_files_round_trip(docs, nothing, tmp_path):
    index = token_files.write_token_files(docs, str(tmp_path / "a"), VOCABULARY)
    rows = sorted(token_files.read_token_files(index).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((t[0] for t in _texts()), key=lambda i: (i is not None, i))
    at = 0
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == at and r["n_tokens"] == len(ids)
        assert ids in [_tokens(t[1]) for t in _texts() if t[0] == r["doc_id"]]
        at += len(ids)
    empty = token_files.write_token_files(nothing, str(tmp_path / "b"), VOCABULARY)
    assert token_files.read_token_files(empty).count() == 0


def test_packing_holds_every_token_once(docs, nothing):
    rows = packing.pack_documents(docs.where("doc_id <> 3"), VOCABULARY, window=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text, _ in _texts():
        if i is not None and i != 3:
            assert [x for _, ids in sorted(pieces[i]) for x in ids] == _tokens(text)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(nothing, VOCABULARY).count() == 0


def test_best_fit_takes_the_tightest_room():
    sequence, offset, count = packing.best_fit_decreasing(np.array([3, 7, 5, 2, 3]), 10)
    assert count == 2 and sequence.tolist() == [0, 0, 1, 1, 1] and offset.tolist() == [7, 0, 0, 8, 5]


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n,percent,chunk", [(4, 85, 1 << 20), (2, 60, 60)])
def test_shingle_join_matches_all_pairs(docs, nothing, n, percent, chunk):
    rows = [(i, _shingles(t, n)) for i, t, _ in _texts() if i is not None]
    component = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = shingle_join.link_documents(docs, n, percent, chunk_shingles=chunk).collect()
    assert len(got) == len(_texts())
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        (i, len(s), component[i]) for i, s in rows}
    assert shingle_join.link_documents(nothing).count() == 0


def test_both_texts_of_a_repeated_id_keep_their_links(spark):
    """Two invented texts under one id, each with a near copy of its own."""
    rng = random.Random(5)
    a, b = (" ".join(f"w{rng.randrange(999)}" for _ in range(80)) for _ in range(2))
    rows = [(5, a), (5, b), (7, a + " end"), (8, b + " end"), (3, b + " last")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["component_id"]) for r in shingle_join.link_documents(df).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (7, 5), (8, 3)]


def test_texts_without_possible_partners_are_dropped_before_the_join(spark):
    docs = spark.range(-2000, 2000).selectExpr("id AS doc_id", "'text' AS text")
    wanted = docs.where("doc_id % 10 = 0").selectExpr("doc_id AS leader")
    left = {r["doc_id"] for r in shingle_join._likely_wanted(docs, wanted).collect()}
    assert set(range(-2000, 2000, 10)) <= left and len(left) < 410


def test_lines_keep_their_first_occurrence(spark, nothing):
    long = " ".join(WORDS * 3)
    rows = [(1, f"{long}\nOnly here\n\nshared line"), (2, f"Shared LINE \n{long} extra\nmine"),
            (3, None), (4, ""), (5, "shared line"), (None, "no id\nmine")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines_removed", F.lit("old"))
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 3), 3: (None, 0), 4: ("", 0), 5: ("", 1), None: (rows[5][1], 0)}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_a_very_frequent_line_stays_once(spark):
    df = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit(" ".join(WORDS[:10])).alias("text"))
    out = line_dedup.remove_repeated_lines(df)
    assert [r["doc_id"] for r in out.where("text <> ''").collect()] == [0]


def test_most_lines_with_a_changed_word_are_found(spark):
    """Lines of invented words: 200 of them, then each with one of 30 words changed."""
    rng = random.Random(9)
    made = [[f"w{rng.randrange(5000)}" for _ in range(30)] for _ in range(200)]
    changed = [[*words[:k % 30], "other", *words[k % 30 + 1:]] for k, words in enumerate(made)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made + changed)], "doc_id long, text string")
    removed = {r["doc_id"] for r in line_dedup.remove_repeated_lines(df).where("lines_removed > 0").collect()}
    assert len(removed) >= 180 and min(removed) >= 200


def test_all_lines_within_the_allowed_edits_are_found(spark):
    """Lines of invented, partly frequent words: 600 of them, then each with a fifth of its words edited."""
    rng = random.Random(4)
    word = lambda: rng.choice(WORDS) if rng.random() < 0.5 else f"w{rng.randrange(5000)}"
    made = [[word() for _ in range(rng.choice([10, 20, 45]))] for _ in range(600)]
    edited = []
    for words in made:
        words, edits = list(words), len(words) // 5
        for k, at in enumerate(sorted(rng.sample(range(len(words)), edits), reverse=True)):
            words[at:at + 1] = [["other"], []][k % 2]
        edited.append(words)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made + edited)], "doc_id long, text string")
    removed = {r["doc_id"] for r in line_dedup.remove_repeated_lines(df).where("lines_removed > 0").collect()}
    assert removed == set(range(600, 1200))


def test_few_unrelated_lines_are_compared_in_full(spark):
    """Lines of 100 invented words: 50 of them, then each with a fifth of its words changed."""
    rng = random.Random(6)
    made = [[rng.randrange(1 << 31) for _ in range(100)] for _ in range(50)]
    changed = [[w + 1 if i % 5 == 0 else w for i, w in enumerate(words)] for words in made]
    texts = spark.createDataFrame(list(enumerate(made + changed)), "line long, words array<int>")
    pairs = texts.alias("x").crossJoin(texts.alias("y")).where("x.line > y.line").selectExpr("x.line AS a", "y.line AS b")
    left = {tuple(r) for r in line_dedup._alike(pairs, texts, 0.8).collect()}
    assert {(i + 50, i) for i in range(50)} <= left and len(left) < 60


def test_only_lines_that_met_a_possible_partner_are_stored(spark):
    """Lines of 100 invented words that all begin alike: 60 unlike ones, and near copies of the first ten."""
    rng = random.Random(8)
    made = [[1, 2, 3, *(rng.randrange(1 << 31) for _ in range(97))] for _ in range(60)]
    copies = [[w + 1 if i % 10 == 5 else w for i, w in enumerate(words)] for words in made[:10]]
    texts = spark.createDataFrame(list(enumerate(made + copies)), "line long, words array<int>")
    keys = line_dedup._keys(texts, 0.8).withColumn("key", F.explode("keys"))
    met = {r["line"] for r in line_dedup._met(keys, 0.8).select("own.line").distinct().collect()}
    assert met == {*range(10), *range(60, 70)}


def test_shuffle_files_go_when_a_step_ends(spark):
    before = spark.conf.get(RELEASE_CONF)
    with shuffles_released(spark):
        assert spark.conf.get(RELEASE_CONF) == "true"
        rows = spark.range(1000).repartition(4, "id").checkpoint()
    assert spark.conf.get(RELEASE_CONF) == before and rows.count() == 1000


def test_a_changed_word_in_a_very_long_line_is_found(spark):
    """A line of 33,000 invented words and its copy with one word changed."""
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" for _ in range(33000)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:700], "other", *words[701:]]))]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["lines_removed"] for r in out.collect()} == {1: 0, 2: 1}


def _vectors():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 16))
    x[20:40] = x[:20] + rng.normal(size=(20, 16)) * 0.08
    x[40:45] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return rows + [(100, None), (101, []), (102, [0.0] * 16), (103, [None] * 16), (104, [math.nan] * 16)]


def test_vector_links_match_all_pairs(spark):
    df = spark.createDataFrame(_vectors(), "vec_id long, embedding array<double>").withColumn("kept", F.lit(1))
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.link_vectors(df, chunk_rows=7).collect()}
    x = np.array([v for i, v in _vectors() if i < 100])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in label:
        label = np.minimum(label, np.where(linked, label, 999).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(x))}
    assert got == expected | {i: (0, i, True) for i in range(100, 105)}
    assert vector_dedup.link_vectors(df.where("vec_id < 0")).count() == 0


def test_vectors_are_stored_once_however_many_chunks_they_meet(spark, tmp_path):
    groups = spark.createDataFrame([(i, 1, v) for i, v in _vectors()[:60]], "leader long, copies long, embedding array<double>")
    chunks = vector_dedup._store_chunks(groups.coalesce(1), str(tmp_path / "chunks"), chunk_rows=7)
    assert chunks.columns == ["size", "chunk"] and chunks.count() == 9
    assert sum(f.stat().st_size for f in (tmp_path / "chunks").iterdir()) == 60 * (16 + 2) * 8
    plan = vector_dedup._link_chunks(chunks, 0.95, 8)._jdf.queryExecution().analyzed().toString()
    assert "embedding" not in plan and "unit" not in plan


def test_short_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(6)
    for size in (2, 3, 5):
        x = rng.normal(size=(80, size))
        df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        got = {r["vec_id"]: r["n_links"] for r in vector_dedup.link_vectors(df).collect()}
        assert got == dict(enumerate((x @ x.T >= 0.95).sum(axis=1) - 1))


def test_top_k_matches_full_scores(spark):
    df = spark.createDataFrame(_vectors(), "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_k_search.top_k_inner_product(
        df, F.col("vec_id") % 7 == 0, k=4, shard_rows=11, block_rows=3).collect()}
    x = np.floor(256 * np.array([v for i, v in _vectors() if i < 100])).astype(int)
    expected = set()
    for q in range(0, 60, 7):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(60) if i != q)[:4]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/1"), ("block", "b.com", "")]
    cases = {"http://A.org/x/15?q": "block", "http://s.a.org/x/2": "allow", "http://aa.org/x/1": "allow",
             "http://b.com": "block", "http://b.community/": "allow", "http://bb.com/": "allow",
             "http://cheap-pills.net/": "block", "http://cheap-pillsx.net/": "allow",
             "http://cheap-pills.org/": "allow", "a.org/x/1": "allow", "": "allow", None: "allow"}
    df = spark.createDataFrame([(u, "old") for u in cases for _ in (0, 1)], "url string, verdict string")
    got = url_filter.filter_urls(df, rules).collect()
    assert len(got) == 2 * len(cases) and {r["url"]: r["verdict"] for r in got} == cases


def test_quality_on_held_out_labels(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(WORDS) + ("$$" if i % 4 == 0 else "") for _ in range(40))) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(5, None), (7777, 1)],
                                   "doc_id long, quality int")
    got = quality.score_quality(docs, labels, teaches=F.col("doc_id") % 3 > 0).collect()
    assert len(got) == 242 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 240 and r["doc_id"] % 3 == 0]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in held) >= 0.95 * len(held)
    few = quality.score_quality(docs, labels, training_rows=120).collect()  # learns from a part of the labels
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in few if r["doc_id"] in range(240)) >= 216
    untaught = quality.score_quality(docs, labels.limit(0))
    assert {r["score"] for r in untaught.collect()} == {0.5}


def test_suffix_model_scores(docs, nothing):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 2 == 0
    rows = suffix_model.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 2 == 0).collect()
    tokens = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]) for i, t, _ in _texts()]
    counts = Counter(w for i, ws in tokens if not held(i) for w in ws)
    total = sum(counts.values())
    for r in rows:
        options = [(len(ws), sum(counts[w] > 0 for w in ws),
                    round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6))
                   for i, ws in tokens if i == r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], round(r["base_score"], 6)) in options
        assert r["train_tokens"] == total and r["held_out"] == held(r["doc_id"])
    # Held-out copies of training texts are likelier than by word counts alone.
    copies = [r for r in rows if r["doc_id"] in (*range(12, 17), 24)
              and r["held_out"] and not held(max(r["doc_id"] - 12, 0) % 12)]
    assert copies and all(r["score"] > r["base_score"] for r in copies)
    assert suffix_model.score_documents(nothing, F.lit(False)).count() == 0


def _tree_scores(train, texts, longest):
    """Log10 probabilities by a suffix tree built context by context, and its depth."""
    words = Counter(w for ws in train for w in ws)
    base = lambda w: (words[w] + 1) / (sum(words.values()) + len(words) + 1)
    levels = []  # per length: kept contexts with their next words

    def p(before, w, length):
        if not length:
            return base(w)
        shorter = p(before, w, length - 1)
        after = levels[length - 1].get(tuple(before[-length:])) if len(before) >= length else None
        if not after:
            return shorter
        return (max(after[w] - 0.75, 0) + 0.75 * len(after) * shorter) / sum(after.values())

    while len(levels) < longest and (not levels or levels[-1]):
        n, found = len(levels) + 1, {}
        for ws in train:
            for i in range(n, len(ws)):
                found.setdefault(tuple(ws[i - n:i]), Counter())[ws[i]] += 1
        kept = {}
        for context, after in found.items():
            size, gain = sum(after.values()), 0
            for w, c in after.items() if size > 1 else ():
                q = p(context, w, n - 1)
                others = (c - 1.75 + 0.75 * len(after) * q if c > 1 else 0.75 * (len(after) - 1) * q) / (size - 1)
                gain += c * math.log(max(others, 1e-30) / q)
            if gain > 1:
                kept[context] = after
        levels.append(kept)
    return [sum(math.log10(p(ws[:i], w, len(levels))) for i, w in enumerate(ws)) for ws in texts], len(levels)


def _passages(kinds):
    """Invented texts of few kinds of words, with passages that occur in two or more of them."""
    rng = random.Random(8)
    text = lambda n: [rng.choice(WORDS[:kinds]) for _ in range(n)]
    shared = [text(12) for _ in range(6)]
    return [text(20) + shared[i % 6] + text(5) + shared[i * i % 6] for i in range(24)]


def _check_tree(spark, longest, kinds=8, **options):
    texts = _passages(kinds)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = suffix_model.score_documents(df.repartition(3), F.col("doc_id") % 4 == 0, **options).collect()
    ended = [[*t, None] for t in texts]
    expected, depth = _tree_scores([t for i, t in enumerate(ended) if i % 4], ended, longest)
    assert [r["score"] for r in sorted(rows)] == pytest.approx(expected, abs=1e-6)
    return depth


def test_contexts_seen_twice_are_judged_like_others(spark):
    _check_tree(spark, 2, kinds=20, longest_context=2)


def test_contexts_dealt_over_all_buckets_are_judged_like_others(spark):
    _check_tree(spark, 2, longest_context=2, spread_count=20)


def test_contexts_grow_while_some_are_kept(spark):
    assert _check_tree(spark, 99) > 3


def test_line_dedup_leaves_no_words_behind(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(line_dedup, "run_root", lambda spark, label: str(tmp_path))
    df = spark.createDataFrame([(1, "ab cd ef gh ij\nkl mn"), (2, "ab cd ef gh kl\nab cd ef gh ij")], "doc_id long, text string")
    rows = line_dedup.remove_repeated_lines(df)
    assert [r["lines_removed"] for r in sorted(rows.collect())] == [0, 2]
    assert os.listdir(tmp_path) == ["first"]  # not the lines, nor the keys by which they met


def test_many_context_lengths_need_few_exchanges(spark, monkeypatch):
    """Made-up texts: how each ends depends on its first word, 1 to 20 words before."""
    texts = [[f"start{i % 2}", *(f"w{n}-{k}" for k in range(n)), f"end{i % 2}"] for n in range(1, 21) for i in range(8)]
    alone, judge = [], suffix_model._judge_frequent
    monkeypatch.setattr(suffix_model, "_judge_frequent", lambda answer: alone.append(1) or judge(answer))
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = suffix_model.score_documents(df, F.col("doc_id") % 8 == 0).collect()
    ended = [[*t, None] for t in texts]
    expected, depth = _tree_scores([t for i, t in enumerate(ended) if i % 8], ended, 99)
    assert [r["score"] for r in sorted(rows)] == pytest.approx(expected, abs=1e-6)
    assert depth > 20 and len(alone) < 5  # lengths tested one by one


def test_longer_contexts_are_tested_as_one_by_one():
    """Made-up tokens: testing eight lengths at once changes what eight single tests do."""
    rng = np.random.default_rng(5)
    n = 3000
    before = rng.integers(1, 3, (n, 8)).astype("<u4")
    for row in np.flatnonzero(rng.random(n) < 0.2):
        before[row, rng.integers(8):] = 0
    context, counts = rng.integers(0, 5, n).astype("<u8"), (rng.random(n) < 0.8).astype("<u4")
    word = ((before[:, 2] + before[:, 5] * context + (rng.random(n) < 0.1)) % 5 + 1).astype("<u4")
    (row, _, p), left, _, _ = suffix_model._grow(context, word, counts, np.full(n, 0.2), before)
    got, expected, still = np.full(n, 0.2), np.full(n, 0.2), np.arange(n)
    got[row] = p
    for step in range(9):
        if step:
            still = still[before[still, step - 1] > 0]
            context = context * np.uint64(3) + before[:, step - 1]
        (row, _, p), grown, _, _ = suffix_model._grow(
            context[still], word[still], counts[still], expected[still], before[still, :0])
        expected[still[row]] = p
        still = still[np.sort(grown)]
    assert (got != 0.2).any() and got == pytest.approx(expected) and sorted(left) == sorted(still)


def test_pieces_match_the_model_and_decode(docs):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {i: t or "" for i, t, _ in _texts()}
    for r in piece_transducer.encode_pieces(docs, PIECES).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == model.encode(texts[r["doc_id"]])
        assert r["decoded"] == texts[r["doc_id"]]


def test_odd_characters_and_very_long_words_keep_their_pieces(spark):
    """Made-up texts: noncharacters, blanks of both kinds, and words without a blank for long."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(8)
    letters = "abcdeXYZ0189+/\ufdd0\u2581\u4e2d \n"
    texts = ["\ufdd0", "a\ufdd0b \ufdd0", " \n \u2581 x", "=" * 3000, "".join(rng.choices(letters[:12], k=50000)),
             *("".join(rng.choices(letters, k=30)) for _ in range(300))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in piece_transducer.encode_pieces(rows, PIECES).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == model.encode(text)
        assert got[i]["decoded"] == text.replace("\u2581", " ")
    assert piece_transducer.encode_pieces(rows.limit(0), PIECES).count() == 0
