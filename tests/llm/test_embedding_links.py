import numpy as np

from allocstar.llm import embedding_links as lattice


def test_nearest_lattice_point_is_never_farther_than_its_neighbours():
    x = np.random.default_rng(0).normal(size=(300, 8)) * 3
    points, roots = lattice.nearest_lattice_points(x), lattice.shortest_lattice_vectors()
    assert len(np.unique(roots, axis=0)) == 240
    around = ((x[:, None] - points[:, None] - roots[None]) ** 2).sum(-1).min(1)
    assert (((x - points) ** 2).sum(-1) <= around + 1e-9).all()
    assert (((2 * points) % 2).std(axis=1) == 0).all() and (points.sum(axis=1) % 2 == 0).all()


def test_links_match_brute_force_with_odd_vectors_and_large_cells(spark, monkeypatch):
    monkeypatch.setattr(lattice, "CHUNK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    rows = [(i, (centres[i % 30] + rng.normal(size=32) * (0.05 if i % 30 else 0.02)).tolist()) for i in range(240)]
    rows += [(1000 + i, rows[0][1]) for i in range(5)] + [(2000, [3 * x for x in rows[1][1]])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(3000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, "s") for i, v in rows], "vec_id long, embedding array<double>, node string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in lattice.linked_vectors(df).collect()}

    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 3000}
    ids = list(good)
    near = np.array([good[i] for i in ids]) @ np.array([good[i] for i in ids]).T >= 0.9
    root = {i: i for i in ids}
    for _ in ids:
        root = {i: min(root[ids[j]] for j in np.flatnonzero(near[k])) for k, i in enumerate(ids)}
    want = {i: (int(near[k].sum()) - 1, root[i]) for k, i in enumerate(ids)}
    assert got == want | {3000 + i: (0, 3000 + i) for i in range(len(odd))}
    assert lattice.linked_vectors(df.limit(0)).count() == 0


def test_recall_at_the_threshold():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(800, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = rng.normal(size=x.shape)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.9 * x + np.sqrt(1 - 0.81) * y / np.linalg.norm(y, axis=1, keepdims=True)
    met = lattice._first_common_cell(lattice.lattice_cells(x), lattice.lattice_cells(y)) < np.iinfo(np.int64).max
    assert met.mean() > 0.93
