"""Runs, fixed phrases and exact copies on small invented rows, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm import collocations, exact_dedup, line_dedup, periodic_runs
from frostline.llm.quotient_filter import add_up, pack, scrambled, unpack, unscrambled


def _runs(words, least_words, least_periods):
    """All runs, by trying every period at every place."""
    found, n = [], len(words)
    for q in range(1, n // least_periods + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            shorter = any(all(words[x] == words[x + r] for x in range(i, i + length - r)) for r in range(1, q))
            if length >= max(least_words, least_periods * q) and not shorter:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words,least_periods", [(24, 3), (4, 3), (6, 4)])
def test_runs_match_brute_force(least_words, least_periods):
    rng = random.Random(least_words)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 4)):
            unit = [rng.randrange(3) for _ in range(rng.randrange(1, 12))]
            texts.append([rng.randrange(2) for _ in range(rng.randrange(40))] + (unit * 9)[:rng.randrange(60)])
        words = np.array([w for t in texts for w in t], dtype=np.int64)
        document = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        expected, before = [], 0
        for text in texts:
            expected += [(s + before, length, q) for s, length, q in _runs(text, least_words, least_periods)]
            before += len(text)
        got = periodic_runs.find_runs(words, document, least_words, least_periods)
        assert [tuple(r) for r in got.tolist()] == expected


def test_collapsed_texts(spark):
    again = " ".join(["Start", *["over and\tover"] * 10, "end"])
    rows = [(1, again), (2, None), (3, " \n"), (4, "plain text"), (4, "plain text"), (None, "é " * 50000), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    got = Counter((r["doc_id"], r["n_words"], len(r["runs"]), r["collapsed"])
                  for r in periodic_runs.collapse_runs(docs).collect())
    assert got == Counter([(1, 32, 1, "Start over and over end"), (2, 0, 0, ""), (3, 0, 0, ""), (5, 0, 0, ""),
                           (4, 2, 0, "plain text"), (4, 2, 0, "plain text"), (None, 50000, 1, "é")])
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_the_earliest_of_equally_strong_runs_is_strongest(spark):
    runs = [(0, 30, 10), (40, 24, 2), (90, 48, 4), (150, 3, 1)]
    df = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start: long, length: long, period: long>>")
    got = [r[0] for r in df.select(periodic_runs.strongest_run(F.col("runs"))).collect()]
    assert (tuple(got[0]), got[1]) == ((40, 24, 2), None)


def test_quotient_filters_are_lossless():
    rng = np.random.default_rng(2)
    for width in (1, 2, 5):
        rows = rng.integers(0, 2 ** 64, (40, width), dtype=np.uint64)[rng.integers(0, 40, 300)]
        keys, counts = add_up(scrambled(rows), np.full(300, 200))
        assert Counter(map(tuple, np.repeat(unscrambled(keys), counts, axis=0).tolist())) == Counter(
            {row: 200 * n for row, n in Counter(map(tuple, rows.tolist())).items()})
        for bucket in range(4):
            own = keys[:, 0] >> np.uint64(62) == bucket
            again = unpack(pack(keys[own], counts[own], 2), 2, bucket)
            assert (again[0] == keys[own]).all() and (again[1] == counts[own]).all()


def _phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").lower()):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        bound = {p[i:i + k] for p, a in found.items() for k in range(2, len(p))
                 for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        scored = []
        for p in found.keys() - bound:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return result


def test_phrases_match_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    words = [*"abcdefgh", "é", "New York city", "as well as it can"]
    sentence = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(1, 9)))
    rows = [(rng.choice([". ", ",", "\r\n", "\t"]).join(sentence() for _ in range(9)), rng.choice(["en", "de", None]))
            for _ in range(150)] + [(None, "en"), ("", None), (" ?! ", "xx")]
    monkeypatch.setattr(collocations, "_TOGETHER", 3)  # so that merging takes several rounds
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("count", F.lit("x")).repartition(11)
    got = [tuple(r) for r in collocations.find_phrases(docs, least=6, top=40).collect()]
    assert len(got) > 60 and len(got) == len(set(got)) and set(got) == _phrases(rows, 6, 40)
    assert collocations.find_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_copies_match_brute_force_over_two_arrivals(spark, tmp_path, digest):
    """The second digest makes many different texts collide."""
    rng = random.Random(4)
    texts = [None, "", " ", "\t\n", "a b", "a\n\nb", "A b", "a b", "x" * 200000, *(f"text {i}" for i in range(40))]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(None, "no id"), (7, "no id")]
    source, state = str(tmp_path / "docs"), str(tmp_path / "state")
    for part in (rows[100:], rows[:100]):
        (spark.createDataFrame(part, "doc_id long, text string").withColumn("copies", F.lit("x"))
         .write.mode("append").parquet(source))
        exact_dedup.absorb_documents(spark, source, state, digest)
    docs = spark.read.parquet(source)
    got = Counter(map(tuple, exact_dedup.mark_copies(docs, exact_dedup.first_copies(spark, state), digest).collect()))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    first = lambda ids: None if None in ids else min(ids)
    assert got == Counter((i, first(ids), len(ids), i == first(ids), hashlib.sha256(text.encode()).hexdigest())
                          for text, ids in groups.items() for i in ids)
    assert exact_dedup.mark_copies(docs.limit(0), exact_dedup.first_copies(spark, state), digest).count() == 0


def test_lines_whose_words_share_codes_stay(spark):
    """Five of 20 words differ, though they agree in the low bits of their hashes."""
    made = spark.range(400000).select(F.concat(F.lit("w"), "id").alias("word"), F.hash(F.concat(F.lit("w"), "id")).alias("h"))
    twins = [(r["a"], r["b"]) for r in made.groupBy(F.col("h").bitwiseAND(0xFFFFF)).agg(
        F.min("word").alias("a"), F.max("word").alias("b")).where("a < b").limit(5).collect()]
    common = [f"same{i}" for i in range(15)]
    lines = [" ".join(common + [t[k] for t in twins]) for k in (0, 1)] + [" ".join(common + [t[0] for t in twins[:4]] + ["x"])]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r["doc_id"]: r["lines_removed"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 1}
