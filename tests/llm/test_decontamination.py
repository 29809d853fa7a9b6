import random
from itertools import combinations

import pytest

from allocstar.llm.decontamination import benchmark_overlaps, drop_contaminated


def test_finds_exact_partial_and_altered_passages_and_leaves_the_rest(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    item = [rng.choice(words) for _ in range(40)]
    noise = lambda n: [rng.choice(words) for _ in range(n)]
    altered = [w if i % 9 != 4 else "other" for i, w in enumerate(item)]
    texts = {1: noise(50) + item + noise(50), 2: noise(9) + altered, 3: item[20:35] + noise(30), 4: noise(500), 5: item[:8] + noise(50),
             6: [w.upper() + "," for w in item], 7: noise(30) + item[-14:], 8: item[:6] + noise(6) + item[12:18] + noise(40), 9: noise(20000) + item}
    rows = [(i, " ".join(t), "k") for i, t in texts.items()] + [(10, None, "k"), (11, "", "k"), (None, " ".join(item), "k"), (1, " ".join(texts[1]), "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    tests = [(0, " ".join(item)), (1, " ".join(item)), (2, "too short to tell"), (3, None), (4, " ".join(noise(11)))]
    benchmark = spark.createDataFrame(tests, "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {r["id"] for r in found} == {1, 2, 3, 6, 7, 9, None}
    assert {r["item_id"] for r in found} == {0}
    assert {(r["id"], r["start"]) for r in found} >= {(1, 50), (3, -20), (9, 20000)}
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [4, 5, 8, 10, 11]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("length", [10, 11, 12, 13])
def test_any_two_replaced_words_leave_a_hit(spark, length):
    item = [f"w{i}" for i in range(length)]
    texts = [" ".join("other" if i in pair else w for i, w in enumerate(item)) for pair in combinations(range(length), 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert drop_contaminated(docs, benchmark).count() == 0


def test_every_fifth_word_replaced_leaves_a_hit(spark):
    item = [f"w{i}" for i in range(60)]
    texts = [" ".join("other" if i % 5 == k else w for i, w in enumerate(item)) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert drop_contaminated(docs, benchmark).count() == 0


def test_short_items_count_word_for_word(spark):
    texts = ["so: Which river is the longest? x", "which river is the", "which river was the longest", "Which river is the longest"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "Which river is the longest?"), (1, "")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()) == [1, 2]


def overlaps_by_hand(texts, items):
    """Every document and item with an overlap, by comparing all places."""
    found = set()
    for d, text in texts.items():
        for i, item in items.items():
            width = min(13, len(item))
            needed = (0.8 if width >= 10 else 1) * width
            for start in range(-len(item) + 1, len(text)):
                same = [0 <= start + k < len(text) and text[start + k] == w for k, w in enumerate(item)]
                if any(sum(same[k:k + width]) >= needed for k in range(len(item) - width + 1)):
                    found.add((d, i))
                    break
    return found


def test_equals_a_comparison_of_all_places(spark):
    rng = random.Random(5)
    few = lambda n, words: [f"w{rng.randrange(words)}" for _ in range(n)]
    items = {i: few(rng.choice([3, 9, 11, 13, 20, 45]), 400) for i in range(25)}
    items |= {100: ["a"] * 30, 101: ["a", "b"] * 10, 102: ["a"] * 9 + ["b"] * 9}
    texts = {i: few(60, 400) for i in range(20)}
    for i in range(20, 60):
        item = items[rng.randrange(25)]
        cut = item[rng.randrange(4):len(item) - rng.randrange(4)]
        texts[i] = few(rng.randrange(30), 400) + [w if rng.random() > 0.1 else "other" for w in cut] + few(20, 400)
    texts |= {60: ["a"] * 50, 61: ["a", "b"] * 20, 62: ["a", "b", "c"] * 20, 63: ["b"] * 5 + ["a"] * 12, 64: ["a"] * 20 + ["b"] * 20, 65: []}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {(r["id"], r["item_id"]) for r in found} == overlaps_by_hand(texts, items)


def test_a_repeated_word_is_one_passage(spark):
    docs = spark.createDataFrame([(1, "same " * 100000), (2, "to and fro " * 30000), (3, "x same y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "same " * 50), (2, "to and fro " * 15)], "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r["id"], r["item_id"], r["start"], r["equal_tokens"]) for r in found) == [(1, 1, 0, 50), (2, 2, 0, 45)]
