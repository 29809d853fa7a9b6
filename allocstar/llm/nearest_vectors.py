"""Nearest neighbours of vectors by vantage-point trees, one for each shard.

A tree splits the vectors of a shard by their distance to a vantage point, again and again.
By the triangle inequality, a branch holds nothing closer to a query than the gap between
the query's distance to the vantage point and those of the branch. Branches are skipped
where ``relax`` times this gap exceeds the distance of the k-th neighbour found so far:
``relax=1`` finds all neighbours, larger factors skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allocstar.llm.common import read_table

#: Bytes of vectors in a shard at most, on average.
SHARD_BYTES = 64 << 20
#: Bytes of query vectors that are searched for at once.
QUERY_BYTES = 8 << 20
#: Vectors that are compared one by one.
LEAF = 128
#: Skip branches whose gap, times this factor, exceeds the k-th distance.
RELAX = 1.25
#: Room for rounding in distances, relative to the longest vector.
ROUNDING = 1e-9


class VantagePointTree:
    """Vectors split by distance to vantage points; searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.inner: list[tuple[int, int, int, np.ndarray, tuple[float, float], tuple[float, float]]] = []  # by start and end, parents first
        todo, rng = [(0, len(ids))], np.random.default_rng(0)
        while todo:
            a, b = todo.pop()
            if b - a <= LEAF:
                continue
            point = vectors[order[rng.integers(a, b)]]
            away = np.linalg.norm(vectors[order[a:b]] - point, axis=1)
            near_first = np.argsort(away, kind="stable")
            order[a:b], away, half = order[a:b][near_first], away[near_first], (b - a) // 2
            self.inner.append((a, a + half, b, point, (away[0], away[half - 1]), (away[half], away[-1])))
            todo += [(a + half, b), (a, a + half)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.squares = (self.vectors ** 2).sum(axis=1)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest vectors of each query but those with its own id: distances (inf if fewer) and ids."""
        near, found = np.full((len(ids), k), np.inf), np.zeros((len(ids), k), dtype=np.int64)
        squares = (queries ** 2).sum(axis=1)
        slack = ROUNDING * np.sqrt(max(self.squares.max(), squares.max()))

        def compare(chosen: np.ndarray, a: int, b: int) -> None:
            """Compare queries with the vectors of a leaf; a rough distance picks those worth an exact one."""
            rough = squares[chosen, None] + self.squares[None, a:b] - 2 * queries[chosen] @ self.vectors[a:b].T
            hopeful = (rough <= (near[chosen, -1:] + slack) ** 2 + slack ** 2) & (self.ids[None, a:b] != ids[chosen, None])
            some = hopeful.any(axis=1)
            chosen, hopeful = chosen[some], hopeful[some]
            q, v = np.nonzero(hopeful)
            exact = np.full(hopeful.shape, np.inf)
            for s in range(0, len(q), 1 << 16):
                at = slice(s, s + (1 << 16))
                exact[q[at], v[at]] = np.sqrt(((queries[chosen[q[at]]] - self.vectors[a + v[at]]) ** 2).sum(axis=1))
            distance = np.hstack([near[chosen], exact])
            candidate = np.hstack([found[chosen], np.broadcast_to(self.ids[a:b], exact.shape)])
            best = np.lexsort((candidate, distance), axis=1)[:, :k]
            near[chosen], found[chosen] = np.take_along_axis(distance, best, 1), np.take_along_axis(candidate, best, 1)

        # First each query's own leaf, so that it knows close vectors before it skips others.
        home, members = np.zeros(len(ids), dtype=np.int64), {(0, len(self.ids)): np.arange(len(ids))}
        for a, middle, b, point, _, (outer, _) in self.inner:
            chosen = members.pop((a, b))
            away = np.linalg.norm(queries[chosen] - point, axis=1)
            members[a, middle], members[middle, b] = chosen[away < outer], chosen[away >= outer]
        for (a, b), chosen in members.items():
            home[chosen] = a
            if len(chosen):
                compare(chosen, a, b)
        reach = {(0, len(self.ids)): (np.arange(len(ids)), np.zeros(len(ids)))}
        branches = {(a, b): (middle, point, low, high) for a, middle, b, point, low, high in self.inner}
        todo = [(0, len(self.ids))]
        while todo:
            a, b = todo.pop()
            chosen, gap = reach.pop((a, b))
            open_ = relax * gap <= near[chosen, -1] + slack
            chosen, gap = chosen[open_], gap[open_]
            if not len(chosen):
                continue
            if (a, b) not in branches:
                compare(chosen[home[chosen] != a], a, b)
                continue
            middle, point, low, high = branches[a, b]
            away = np.linalg.norm(queries[chosen] - point, axis=1)
            for part, (least, most) in (((middle, b), high), ((a, middle), low)):
                reach[part] = chosen, np.maximum(gap, np.maximum(least - away, away - most))
                todo.append(part)
        return near, found


def usable(vector: str) -> Column:
    """Whether a vector is there, not zero, and has only finite components."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))


def nearest_vectors(queries: DataFrame, df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                    relax: float = RELAX) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance, found in the trees of all shards.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score`` (its distance, in
    double precision). Equal distances go by id. A vector isn't its own neighbour, nor is any
    with the same id. Ids are whole numbers. Vectors take no part if they are null, empty or zero, hold null or
    non-finite components, or have no id; only vectors of the query's length are its
    neighbours. Of rows that repeat an id, the one with the smallest vector counts.
    """
    spark = df.sparkSession

    def cleaned(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return kept.filter(F.col("id").isNotNull() & usable("vector")).groupBy("id").agg(F.min("vector").alias("vector"))

    size = df.agg(F.sum(F.size(vector_col).cast("long") * 8)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism * 2, size // SHARD_BYTES + 1)
    shared = cleaned(df).select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = cleaned(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1).cast("int"))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")
    dealt = (shared.unionByName(asked).withColumn("dims", F.size("vector")).repartitionById(shards, "shard")
             .sortWithinPartitions("shard", "dims", "asks", "id"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, vectors, tree = None, [], [], None
        for batch in batches:
            for (shard, dims, asks), rows in batch.groupby(["shard", "dims", "asks"], sort=False):
                if (shard, dims) != key:
                    key, ids, vectors, tree = (shard, dims), [], [], None
                own, points = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
                if not asks:
                    ids.append(own)
                    vectors.append(points)
                    continue
                if tree is None and ids:
                    tree = VantagePointTree(np.concatenate(ids), np.concatenate(vectors))
                    ids, vectors = [], []
                if tree is None:
                    continue
                at_once = max(1, QUERY_BYTES // points[0].nbytes)
                for a in range(0, len(own), at_once):
                    near, found = tree.search(own[a:a + at_once], points[a:a + at_once], k, relax)
                    there = np.isfinite(near)
                    yield pd.DataFrame({"query_id": np.repeat(own[a:a + at_once], there.sum(axis=1)), "id": found[there], "score": near[there]})

    found = dealt.mapInPandas(search, "query_id long, id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(embeddings.filter("vec_id % 100 = 0"), embeddings)
