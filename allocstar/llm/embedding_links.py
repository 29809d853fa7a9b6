"""Near-duplicate embeddings by lattice hashing.

Random projections of the unit vectors are rounded to points of the E8 lattice, the
densest packing in eight dimensions. Vectors that share a lattice cell in one of several
tables, or whose neighbouring cells meet, are compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import read_table, stored
from allocstar.llm.components import connected_components
from allocstar.llm.simhash import spanning_links

TABLES = 14
#: A cell is a point in each of so many lattices, over 8 projections each.
LATTICES = 3
#: Neighbouring cells that each vector visits beside its own, in each table.
PROBES = 3
#: Lattice units per projected standard deviation; larger means smaller cells.
SCALE = 1.1
#: Members of a cell that are compared in one go; larger cells are split into pairs of such chunks.
CHUNK = 512


def shortest_lattice_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or all of +-1/2 with an even number of minus signs."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row of eight: the nearer one of two even-sum integer grids, half a unit apart."""

    def even_sum(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        error = y - point
        worst = np.abs(error).argmax(axis=-1)[..., None]
        odd = (point.sum(axis=-1, keepdims=True) % 2) != 0
        step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0) * odd
        np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + step, -1)
        return point

    a, b = even_sum(x), even_sum(x - 0.5) + 0.5
    return np.where(((x - a) ** 2).sum(-1, keepdims=True) <= ((x - b) ** 2).sum(-1, keepdims=True), a, b)


def lattice_cells(unit: np.ndarray, seed: int = 0) -> np.ndarray:
    """Cell ids of unit vectors, shaped (vectors, tables, 1 + probes); the first is the vector's own cell."""
    rng = np.random.default_rng(seed)
    n, dims = unit.shape
    directions = rng.normal(size=(TABLES, dims, 8 * LATTICES)) * SCALE / np.sqrt(8)
    mixers = rng.integers(1, 2**62, size=(LATTICES, 8), dtype=np.int64) * 2 + 1
    tables = rng.integers(0, 2**62, size=TABLES, dtype=np.int64)
    roots = shortest_lattice_vectors()
    cells = np.empty((n, TABLES, 1 + PROBES), dtype=np.int64)
    for t in range(TABLES):
        x = (unit @ directions[t]).reshape(n, LATTICES, 8)
        points = nearest_lattice_points(x)
        own = ((2 * points).astype(np.int64) * mixers).sum(axis=(1, 2)) + tables[t]
        gain = ((x - points) @ roots.T).reshape(n, -1)  # the larger, the nearer the neighbouring cell
        steps = ((2 * roots).astype(np.int64)[None] * mixers[:, None]).sum(axis=2).ravel()
        cells[:, t, 0] = own
        cells[:, t, 1:] = own[:, None] + steps[np.argpartition(-gain, PROBES, axis=1)[:, :PROBES]]
    return cells


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # keeps very large and small components in range
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _first_common_cell(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell where two vectors meet, one of them at home; each pair counts there alone."""
    most = np.iinfo(np.int64).max
    ours = np.where((b == a[:, :, :1]).any(axis=2), a[:, :, 0], most).min(axis=1)
    theirs = np.where((a == b[:, :, :1]).any(axis=2), b[:, :, 0], most).min(axis=1)
    return np.minimum(ours, theirs)


def _links_in_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each linked vector of a tile: the other vectors it links to here, and one link towards its group."""
    unit = _unit(tile["vector"])
    i, j = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    chunk = tile["chunk"].to_numpy()
    if tile["left"].iat[0] != tile["right"].iat[0]:
        i, j = i[chunk[i] != chunk[j]], j[chunk[i] != chunk[j]]
    if len(i):
        cells = np.stack(tile["cells"].to_numpy()).reshape(len(tile), TABLES, 1 + PROBES)
        here = np.concatenate([_first_common_cell(cells[i[k:k + 50_000]], cells[j[k:k + 50_000]])
                               for k in range(0, len(i), 50_000)]) == tile["cell"].iat[0]
        i, j = i[here], j[here]
    node, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
    root = spanning_links(i, j, len(tile))
    linked = links > 0
    return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})


def linked_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Number of links and group of every vector.

    Two vectors link if their cosine is at least ``threshold``. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing; vectors of
    different length don't link. Equal vectors are compared once and count with their
    number. Returns the id, ``n_links`` and ``component_id`` (the smallest id reachable).
    """
    usable = (F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector_col, lambda x: x != 0))
    rows = df.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = (rows.filter("node is not null").groupBy("node")
                .agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("low")))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                cells = lattice_cells(_unit(same["vector"])).reshape(len(same), -1)
                yield same.assign(cells=list(cells))

    kind = df.schema[vector_col].dataType.simpleString()
    vectors = stored(distinct.mapInPandas(coded, f"node long, vector {kind}, copies long, low long, cells array<long>"), "cells")
    # Cells that hold one vector alone, or only passing ones, need no comparison.
    visits = vectors.select("node", F.size("vector").alias("dims"), F.posexplode("cells").alias("place", "cell"))
    sizes = (visits.groupBy("cell", "dims").agg(F.count("*").alias("members"), F.count_if(F.col("place") % (1 + PROBES) == 0).alias("home"))
             .filter("members > 1 and home > 0"))
    members = visits.join(sizes, ["cell", "dims"]).select("cell", "node", F.ceil(F.col("members") / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.hash("node", "cell"), F.col("chunks"))
    tiles = (members.withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("cell", "node", "chunk", F.least("chunk", "other").alias("left"), F.greatest("chunk", "other").alias("right"))
             .join(vectors.drop("low"), "node"))
    tile = ["cell", "left", "right"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_ = None  # the last tile of a batch may go on in the next one
        for batch in batches:
            batch = batch if open_ is None else pd.concat([open_, batch], ignore_index=True)
            keys = batch[tile].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            found = [_links_in_tile(batch.iloc[a:b], threshold) for a, b in zip(starts, starts[1:]) if b - a > 1]
            open_ = batch.iloc[starts[-1]:]
            if found:
                yield pd.concat(found)
        if open_ is not None and len(open_) > 1:
            yield _links_in_tile(open_, threshold)

    links = stored(tiles.repartition(*tile).sortWithinPartitions(*tile)
                   .mapInPandas(search, "node long, links long, root long"), "vector_links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("node", "root")).withColumnRenamed("root", "top")
    placed = (vectors.select("node", "copies", "low").join(counts, "node", "left").join(roots, "node", "left")
              .withColumn("top", F.coalesce("top", "node")))
    groups = placed.groupBy("top").agg(F.min("low").alias("component_id"))
    known = placed.join(groups, "top").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first one of each group is kept."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
