"""Neighbours from vantage-point trees against a comparison with every vector."""

import numpy as np

from allocstar.llm.nearest_vectors import VantagePointTree, nearest_vectors


def all_distances(vectors, query_id, query):
    """Neighbours of one query by distance and id, over all vectors of its length."""
    return sorted((float(np.sqrt(((np.array(v) - query) ** 2).sum())), i) for i, v in vectors.items() if i != query_id and len(v) == len(query))


def clustered(n, dims=16):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(20, dims)) * 5
    return middles[rng.integers(0, 20, n)] + rng.normal(size=(n, dims))


def test_factor_one_finds_all_and_larger_ones_most():
    points = clustered(6000)
    points[::50] = points[7]  # copies, so ties
    ids, asked = np.arange(6000)[::-1].copy(), np.arange(0, 6000, 100)
    tree = VantagePointTree(ids, points)
    exact = [[i for _, i in all_distances(dict(zip(ids.tolist(), points)), ids[q], points[q])[:10]] for q in asked]
    near, found = tree.search(ids[asked], points[asked], 10, 1)
    assert found.tolist() == exact
    assert (np.diff(near, axis=1) >= 0).all()
    _, found = tree.search(ids[asked], points[asked], 10, 1.5)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found.tolist(), exact)]) >= 0.9


def test_vectors_of_every_kind(spark):
    points = {i: [float(x) for x in v] for i, v in enumerate(np.round(clustered(700, 4), 1))}
    points.update({i: points[3] for i in range(700, 760)})
    points.update({900: [1.0, 2.0], 910: [1.0, 2.5], 920: [1e-200, 0.0, 0.0, 0.0]})
    odd = [(1000, None), (1010, []), (1020, [0.0] * 4), (1030, [1.0, None, 2.0, 3.0]), (1040, [1.0, float("nan"), 2.0, 3.0]),
           (1050, [1.0, float("inf"), 2.0, 3.0]), (None, [1.0, 2.0, 3.0, 4.0]), (0, [99.0] * 4), (0, points[0])]
    df = spark.createDataFrame([(i, v, 1, 0.5) for i, v in [*points.items(), *odd]], "vec_id long, embedding array<double>, rank int, score double")
    got = {}
    for r in sorted(nearest_vectors(df.filter("vec_id % 10 = 0"), df, k=7, relax=1).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], round(r["score"], 9)))
    expected = {q: [(n, i, round(d, 9)) for n, (d, i) in enumerate(all_distances(points, q, np.array(points[q]))[:7], 1)]
                for q in points if q % 10 == 0}
    assert got == expected
    assert nearest_vectors(df.limit(0), df).count() == 0
    assert nearest_vectors(df, df.limit(0)).count() == 0
