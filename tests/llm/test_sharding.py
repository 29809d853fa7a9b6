from pyspark.sql import functions as F

from allocstar.llm.sharding import permuted, shuffle_into_shards


def test_permutation_hits_every_number_once(spark):
    for rows in (1, 2, 3, 5, 16, 17, 101, 1000):
        got = [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, 7)).collect()]
        assert sorted(got) == list(range(rows))
        assert rows < 100 or got != sorted(got)


def test_shards_are_even_gapless_and_the_same_for_any_input_order(spark):
    rows = [(i if i % 9 else None, f"text {i % 50}", "old") for i in range(500)] + [(7, "same", "old")] * 5
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    first = shuffle_into_shards(df, 7, ["doc_id", "text"]).collect()
    again = shuffle_into_shards(df.orderBy(F.desc("text")).repartition(3), 7, ["doc_id", "text"]).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    slots = {}
    for r in first:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(df.limit(0), 7, ["doc_id"]).count() == 0
