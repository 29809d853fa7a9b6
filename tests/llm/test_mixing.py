from itertools import product

from pyspark.sql import functions as F

from allocstar.llm.mixing import mix_documents, route, weighted_targets


def test_flow_cost_is_the_least_of_all_ways():
    supply, members, quotas = {"x": 2, "y": 3, "xy": 2}, {"x": ["x"], "y": ["y"], "xy": ["x", "y"]}, {"x": 5, "y": 4}
    flow = route(supply, members, quotas)
    assert sum(flow.values()) == 9

    def cost(taken):
        return sum(sum((i // supply[p]) ** 2 for i in range(n)) for p, n in taken.items())

    ways = [dict(x=x, y=y, xy=xy) for x, y, xy in product(range(7), range(10), range(7))
            if x + y + xy == 9 and x <= 5 and y <= 4]
    assert cost(flow) == min(map(cost, ways))


def test_flows_of_sources_that_share_nothing_stay_apart():
    n = 50_000
    supply = {f"p{i}": 10 for i in range(n)} | {"joint": 10}
    members = {f"p{i}": [i] for i in range(n)} | {"joint": [0, 1]}
    flow = route(supply, members, {i: 12 for i in range(n)})
    assert flow["p0"] + flow["p1"] + flow["joint"] == 24 and flow["joint"] >= 4
    assert {flow[f"p{i}"] for i in range(2, n)} == {12}


def test_targets_share_all_words_by_weight_up_to_the_cap():
    assert weighted_targets({"b": 100, "a": 100, None: 100}) == {"a": 50.0, "b": 100.0, None: 150.0}
    capped = weighted_targets({"a": 300, "b": 10, "c": 20})
    assert capped == {"a": 240.0, "b": 30.0, "c": 60.0}
    assert weighted_targets({}) == {}


def test_overlapping_sources_meet_their_targets_with_odd_rows(spark):
    rows = [(i, 1 + i % 40, [["a"], ["b"], ["a", "b"], ["b", None]][i % 4], "old") for i in range(2000)]
    rows += [(None, 5, ["a"], "old"), (-1, 0, ["a"], "old"), (-2, 7, [], "old"), (-3, 7, None, "old"), (-4, None, ["a"], "old")]
    df = spark.createDataFrame(rows, "doc_id long, words long, sources array<string>, pattern string")
    targets = {"a": 30000, "b": 25000, None: 9000}
    got = mix_documents(df, F.col("sources"), F.col("words"), lambda sizes: targets, ["doc_id"]).collect()
    assert len(got) == len(rows)
    assert abs(sum((r["words"] or 0) * r["copies"] for r in got) - 64000) < 50
    assert {r["copies"] for r in got if r["doc_id"] is not None and r["doc_id"] < 0} == {0}
    assert max(r["copies"] for r in got) <= 3
    assert mix_documents(df.limit(0), F.col("sources"), F.col("words"), lambda s: {}, ["doc_id"]).count() == 0


def test_each_of_many_sources_comes_near_its_target(spark):
    docs = spark.range(60_000).select("id", (F.col("id") % 3000).cast("string").alias("source"), F.lit(10).alias("words"))
    mixed = mix_documents(docs, F.array("source"), F.col("words"), lambda sizes: {s: n * 1.5 for s, n in sizes.items()}, ["id"])
    taken = mixed.groupBy("source").agg(F.sum(F.col("words") * F.col("copies")).alias("taken")).collect()
    # a source of 20 documents can miss by half of the few that share a bin
    assert len(taken) == 3000 and max(abs(r["taken"] - 300) for r in taken) <= 20
    assert abs(sum(r["taken"] for r in taken) - 900_000) < 9_000
