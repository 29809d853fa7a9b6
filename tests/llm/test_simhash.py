import numpy as np
import xxhash
from pyspark.sql import functions as F

from allocstar.llm import simhash
from allocstar.llm.components import connected_components


def plain_fingerprint(text, shingle=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", lowered) if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(items, linked):
    """Smallest reachable item of each item, by brute force over all pairs."""
    root = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_matches_plain_python():
    for text in [None, "", " \n", "One", "a b", "The cat SAT on the mat.\nÉcole x the cat sat", "x " * 500]:
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_close_pairs_are_all_pairs_within_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 20)
    prints = np.unique(np.concatenate([base, *[base ^ (1 << rng.integers(0, 63, 20)) for _ in range(6)]]))
    for radius in (0, 1, 2, 3, 5):
        i, j = simhash.close_pairs(prints, radius)
        want = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
                if bin(int(prints[a] ^ prints[b])).count("1") <= radius}
        assert set(zip(i.tolist(), j.tolist())) == want


def test_links_join_what_brute_force_joins_also_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 4)
    rng = np.random.default_rng(2)
    base = rng.integers(-2**62, 2**62, 6)
    near = np.repeat(base, 25)
    for _ in range(3):
        near = near ^ (1 << rng.integers(0, 63, len(near)))
    prints = sorted({*base.tolist(), *near.tolist(), 0, -1})
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "p long"), 2)
    got = {p: p for p in prints} | {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == plain_roots(prints, lambda a, b: bin((a ^ b) % 2**64).count("1") <= 2)


def test_components_of_a_long_chain_and_an_empty_graph(spark):
    chain = spark.range(100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["root"]) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 101)}
    assert connected_components(chain.limit(0)).count() == 0


def test_one_document_of_each_group_stays_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text, "x"), (1, text.upper(), "y"), (1, text.upper(), "y"), (2, None, None), (4, "", "z"),
            (5, "something else entirely here now", "z"), (None, text, "n"), (None, "only a null id here today", "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = simhash.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[5], rows[7]], key=str)
    assert simhash.keep_one_of_each_group(df.limit(0)).count() == 0
