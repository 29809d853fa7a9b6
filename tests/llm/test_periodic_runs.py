"""Periodic runs against a scan of every period, on words and texts made up for the tests."""

import hashlib
import random

import numpy as np

from allocstar.llm.periodic_runs import CommonExtensions, collapse_runs, find_runs, run_report


def runs_by_scan(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_scan_of_every_period():
    rng = random.Random(7)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 6)):
            n, letters = rng.choice([0, 1, 5, 6, 7, 12, 40, 150]), rng.choice([1, 2, 3, 60])
            words = [rng.randrange(letters) for _ in range(n)]
            if n and rng.random() < 0.6:
                a = rng.randrange(n)
                p = 1 + rng.randrange(max(1, (n - a) // 3))
                words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
            texts.append(words)
        found = find_runs([np.array(t, dtype=np.int32) for t in texts])
        assert [[tuple(r) for r in f.tolist()] for f in found] == [runs_by_scan(t) for t in texts]


def test_common_extensions_equal_a_word_by_word_count():
    flow = np.array([*np.random.default_rng(3).integers(0, 2, 300), *[0, 1, 1] * 60, 9], dtype=np.int32)
    i, j = (x.ravel() for x in np.meshgrid(np.arange(0, 480, 7), np.arange(1, 480, 5)))
    i, j = i[i != j], j[i != j]
    expected = [next(k for k in range(len(flow)) if flow[a + k] != flow[b + k]) if max(a, b) < len(flow) - 1 else 0 for a, b in zip(i, j)]
    assert CommonExtensions(flow)(i, j).tolist() == expected


def test_one_very_long_text_of_equal_words():
    (runs,) = find_runs([np.zeros(300_000, dtype=np.int32)])
    assert runs.tolist() == [[0, 300_000, 1]]


def test_texts_of_every_kind(spark):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    repeated = "go\tto  the shop " * 5 + "now"
    rows = [(1, repeated, 5), (1, repeated, 5), (2, None, 6), (None, "", None), (3, "no no no no no", 7), (4, "é é é é é é x é", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(map(tuple, run_report(df).collect()), key=str)
    assert got == sorted([
        (1, 1, 0, 20, 4, 5000, sha("0,20,4\n"), sha("go to the shop now"))] * 2 + [
        (2, 0, None, None, None, None, sha(""), sha("")), (None, 0, None, None, None, None, sha(""), sha("")),
        (3, 0, None, None, None, None, sha(""), sha("no no no no no")),
        (4, 0, None, None, None, None, sha(""), sha("é é é é é é x é"))], key=str)
    assert run_report(df.limit(0)).count() == 0


def test_runs_and_collapsed_text(spark):
    df = spark.createDataFrame([("a a a a a a b c b c b c b c d",)], "text string")
    (row,) = df.select(collapse_runs(df["text"]).alias("x")).select("x.*").collect()
    assert [tuple(r) for r in row["runs"]] == [(0, 6, 1), (6, 8, 2)]
    assert row["collapsed"] == "a b c d"
