import math
import random
import re
import zlib
from collections import Counter

from allocstar.llm import language_model as lm


def test_counts_and_base_score_match_plain_python_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK_BYTES", 20_000)
    rng = random.Random(5)
    after = {w: rng.sample(range(60), 3) for w in range(60)}  # each word has few followers

    def text():
        w, words = rng.randrange(60), []
        for _ in range(rng.randint(1, 80)):
            words.append(f"Wört{w}" if rng.random() < 0.99 else f"rare{rng.randrange(10**6)}")
            w = rng.choice(after[w])
        return " \t".join(words)

    rows = [(i, text(), "x") for i in range(900)] + [(900, None, "x"), (901, "", "x"), (902, "wört1 " * 5000, "x"), (None, "WöRT1 wört2", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    got = {r["doc_id"]: r for r in lm.score_texts(df).collect()}
    assert len(got) == len(rows)

    def tokens(t):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w] + [None]

    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(w for i, t, _ in rows if not out(i) for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    for i, t, _ in rows:
        r, words = got[i], tokens(t)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (out(i), len(words), sum(w in seen for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    test = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in test) > 0.6 * sum(r["base_score"] for r in test)
    assert lm.score_texts(df.limit(0)).count() == 0


def test_weights_settle_where_the_held_out_likelihood_is_highest():
    grid = {(3, 10, 20, -1): 30, (3, 30, 20, 5): 70}
    w = lm.learn_weights(grid)[3]

    def likelihood(w):
        return sum(n * math.log(sum(x * (0 if s < 0 else 10 ** (-s / 10)) for x, s in zip(w, key[1:]))) for key, n in grid.items())

    others = [(a / 50, b / 50, 1 - a / 50 - b / 50) for a in range(1, 50) for b in range(50 - a)]
    assert likelihood(w) >= max(map(likelihood, others)) - 1e-3
