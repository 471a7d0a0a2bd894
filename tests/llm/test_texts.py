"""Periodic runs, fingerprints and ranked search against plain versions, on small made-up texts."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.llm import fingerprints, ranked_search, repeats


def plain_runs(words):
    """Every maximal stretch with its smallest period, by trying all periods."""
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i < n - p:
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p), p)
            i = j
    return sorted((s, e - s, p) for (s, e), p in found.items())


def periodic_text(rng):
    """A made-up text of few different words with periodic stretches in it."""
    words = []
    for _ in range(rng.randint(0, 6)):
        root = [rng.choice("abcdef"[:rng.randint(1, 6)]) for _ in range(rng.choice([1, 2, 3, 5, 9, 12, 17, 33, 70]))]
        long = rng.randint(1, 6 * len(root))
        words += [root[i % len(root)] for i in range(long)] + [rng.choice("abxyz") for _ in range(rng.randint(0, 9))]
    return words


def test_runs_equal_those_of_trying_all_periods():
    rng = random.Random(7)
    for _ in range(300):
        words = periodic_text(rng)
        got = repeats.find_runs(np.array([ord(w) for w in words], dtype=np.int64))
        assert list(map(tuple, got.tolist())) == plain_runs(words)


def test_periodic_runs_of_a_table(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a " * 40, "one two three", "x\x1cy " * 9, "a " * 40] + [
        " ".join(periodic_text(rng)) for _ in range(60)] + [" ".join(f"w{i % 3001}" for i in range(50_000))]
    docs = spark.createDataFrame([(None if i == 4 else i % 50, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int")
    got = repeats.periodic_runs(docs.coalesce(1)).collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 50_000, 3001)]
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repeats.periodic_runs(docs.limit(0)).collect() == []


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(1)
    def prose(n):
        known = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(400)]
        return " ".join(rng.choices(known, k=n))
    texts = [prose(n) for n in (60, 200, 200, 1000, 5000, 40_000)]
    rows = [(i, t, t[:len(t) * 3 // 4] + prose(9 + len(t) // 20)[:len(t) // 4], prose(len(t) // 6))
            for i, t in enumerate(texts)]
    rows += [(None, None, "", "ab"), (7, "", None, "é"), (7, "same", "same", "é" * 9)]
    df = fingerprints.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, e string, o string"),
                                        a="text", b="e", c="o")
    got = df.withColumn("near", fingerprints.likeness("a", "b")).withColumn(
        "far", fingerprints.likeness("a", "c")).withColumn("none", fingerprints.likeness("a", F.lit(None).cast("string"))).collect()
    for r in got[:6]:
        assert r.near > r.far + 0.2 and 0 <= r.far and r.near < 1 and r.none is None
    assert [r.near for r in got[6:]] == [1, 1, 1] and got[6].a == got[7].a


def test_a_fingerprint_counts_the_triplets_of_its_own_text_only():
    texts = [b"abcdefgh", b"", b"ab", b"zzzzzz", b"abcdefgh"]
    together = fingerprints.digests(texts)
    assert all((fingerprints.digests([t])[0] == d).all() for t, d in zip(texts, together, strict=True))


WORDS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_search(docs, items, k):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = {d: WORDS.findall((t or "").translate(fold)) for d, t in docs}
    n_docs, total = sum(map(bool, split.values())), sum(map(len, split.values()))
    known = {t for words in split.values() for t in words}
    dfs = {t: sum(t in words for words in map(set, split.values())) for t in known}
    out = []
    for item, text in items:
        scores = []
        for d, words in split.items():
            m = 100 - 50 + 50 * len(words) * n_docs // max(1, total)
            score = 0
            for t in set(WORDS.findall((text or "").translate(fold))):
                df, tf = dfs.get(t, 0), words.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (
                    10 ** 9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("at_once", [1000, 7])
def test_ranked_search_equals_scoring_every_pair(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(5)
    vocabulary = [f"W{i}" for i in range(60)] + ["Éa", "éa", "ß", "12"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    def text(n):
        return "".join(w + rng.choice([" ", "-", "\n", "\x7f", "_"]) for w in rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.randint(0, 50))) for i in range(300)] + [(300, None), (301, ""), (302, text(20_000))]
    docs += [(400 + i, docs[5][1]) for i in range(8)]  # equal scores
    items = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(90, None), (91, "unheard-of")]
    got = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                       spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 10)
    nothing = ranked_search.best_documents(spark.createDataFrame([], "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string"))
    assert nothing.collect() == []


def test_shared_sums_add_up():
    rng = np.random.default_rng(2)
    queries = [set(np.flatnonzero(rng.random(40) < 0.4).tolist()) for _ in range(30)]
    sums = ranked_search.SharedSums(queries)
    values = rng.integers(0, 1000, (40, 7))
    assert (sums(values) == np.stack([values[sorted(q)].sum(0) for q in queries])).all()
    additions = sum(map(len, sums.groups)) + len(sums.steps) + sum(map(len, sums.needs))
    assert additions < sum(map(len, queries)) * 0.7
