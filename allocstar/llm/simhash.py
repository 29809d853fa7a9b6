"""Near-duplicate documents by SimHash fingerprints and a bit-sliced Hamming search.

Fingerprints at most ``radius`` bits apart agree in all but ``radius`` of a few bit
fields. Fingerprints that agree in the other fields form a candidate group. Large groups
are split by further fields of the bits still free, which loses no pair, until few
enough fingerprints are left. Inside a group, bit planes hold one bit of 64
fingerprints in each machine word, and carry-save counters add up many distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table, row_key, stored
from allocstar.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Candidate groups above this size are split by further bit fields.
LARGE_GROUP = 2048
#: No further split once so few bits are free; a group then has 2**LEAST_FREE fingerprints at most.
LEAST_FREE = 15
#: Hashes counted at once, which bounds the memory that a long text takes.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, repeats included, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, text_col: str, shingle: int, name: str) -> DataFrame:
    """Add the SimHash of every text as a long column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return df.withColumn(name, hashed(F.col(text_col)))


def _exceeds(count: np.ndarray, limit: int) -> np.ndarray:
    """Bits set where a bit-sliced counter (lowest bit first) is above the limit."""
    above, equal = np.zeros_like(count[0]), ~np.zeros_like(count[0])
    for k in reversed(range(len(count))):
        if limit >> k & 1:
            equal &= count[k]
        else:
            above |= equal & count[k]
            equal &= ~count[k]
    return above


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of fingerprints at most ``radius`` bits apart; all of them are compared.

    Plane b holds bit b of every fingerprint, 64 to a word. For a block of rows, each
    plane's differences go into carry-save counters; a block is given up once every
    distance in it exceeds the radius.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    bits = bits[:, bits.min(axis=0) != bits.max(axis=0)]  # planes that are the same throughout add nothing
    padded = np.zeros((-n % BITS + n, bits.shape[1]), dtype=np.uint8)
    padded[:n] = bits
    planes = np.packbits(np.ascontiguousarray(padded.T), axis=1, bitorder="little").view("<u8")
    inside = np.packbits(np.arange(len(padded)) < n, bitorder="little").view("<u8")
    counters = (radius + 1).bit_length()
    found_i, found_j = [], []
    rows_at_once = max(1, (1 << 22) // len(padded))
    for top in range(0, n, rows_at_once):
        own = bits[top:top + rows_at_once]
        near = np.tile(inside, (len(own), 1))
        count = np.zeros((counters, *near.shape), dtype="<u8")
        for b, plane in enumerate(planes, 1):
            carry = plane ^ (np.uint64(0) - own[:, b - 1].astype(np.uint64))[:, None]
            for c in count:
                carry, c[...] = carry & c, carry ^ c
            near &= ~carry  # more than the counters can hold
            if b % 8 == 0 or b == len(planes):
                near &= ~_exceeds(count, radius)
                if np.bitwise_count(near).sum() == len(own):  # each row is near itself alone
                    break
        i, j = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        i += top
        found_i.append(i[i < j])
        found_j.append(j[i < j])
    return np.concatenate(found_i), np.concatenate(found_j)


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest position reachable from each of n positions over the pairs (i, j)."""
    root = np.arange(n)
    while len(i):
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    while (root[root] != root).any():
        root = root[root]
    return root


def _fields(bits: list[int], radius: int, fields: int) -> list[list[int]]:
    """The bits left free by each choice of ``fields - radius`` agreeing fields out of ``fields``."""
    split = [list(part) for part in np.array_split(bits, fields)]
    return [[int(b) for k in free for b in split[k]] for free in combinations(range(fields), radius)]


def _mask(free: list[int]) -> int:
    """The bits that must agree, as a signed 64-bit mask."""
    mask = ~sum(1 << b for b in free) & (1 << BITS) - 1
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join all fingerprints at most ``radius`` bits apart, directly or over others.

    ``prints`` has one long column of distinct fingerprints. A group yields one link at
    most for each member, not all its pairs.
    """
    (name,) = prints.columns

    def grouped(masked: DataFrame) -> DataFrame:
        return masked.groupBy("mask", "agreed").agg(F.count("*").alias("members")).filter("members > 1")

    def members(free_sets: list[list[int]]) -> DataFrame:
        masks = F.array(*[F.lit(_mask(free)) for free in free_sets])
        return (prints.select(F.col(name).alias("print"), F.explode(masks).alias("mask"))
                .withColumn("agreed", F.col("print").bitwiseAND(F.col("mask"))))

    free_sets, groups = _fields(list(range(BITS)), radius, radius + 2), []
    level = members(free_sets)
    while True:
        sizes = grouped(level)
        last = max(map(len, free_sets)) <= LEAST_FREE
        ready = sizes if last else sizes.filter(F.col("members") <= LARGE_GROUP)
        groups.append(level.join(ready, ["mask", "agreed"]).groupBy("mask", "agreed")
                      .agg(F.collect_list("print").alias("prints")).select("prints"))
        if last:
            break
        # A large group splits by the fields of its free bits: one more field has to agree.
        finer = {_mask(free): _fields(free, radius, radius + 1) for free in free_sets}
        free_sets = list({_mask(f): f for parts in finer.values() for f in parts}.values())
        choices = F.create_map(*[x for mask, parts in finer.items()
                                 for x in (F.lit(mask), F.array(*[F.lit(_mask(p)) for p in parts]))])
        level = stored(level.join(sizes.filter(F.col("members") > LARGE_GROUP), ["mask", "agreed"])
                       .select("print", F.explode(choices[F.col("mask")]).alias("mask"))
                       .distinct().withColumn("agreed", F.col("print").bitwiseAND(F.col("mask"))), "large_groups")
        if level.isEmpty():
            break

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["prints"]:
                group = np.asarray(group, dtype=np.int64)
                i, j = close_pairs(group, radius)
                root = spanning_links(i, j, len(group))
                tied = root != np.arange(len(group))
                yield pd.DataFrame({"a": group[tied], "b": group[root[tied]]})

    found = groups[0]
    for more in groups[1:]:
        found = found.unionByName(more)
    return found.mapInPandas(search, "a long, b long")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id``, ``row_key`` (a hash of id and text), ``fingerprint`` (long) and
    ``first``: id and row key of the group's first document, by smallest id, null ids last.
    A group holds all documents reachable over fingerprints at most ``radius`` bits apart.
    Null and empty texts have fingerprint 0 and link like any other.
    """
    docs = stored(add_fingerprints(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle,
                                   "fingerprint").select("id", row_key("id", "text").alias("row_key"), "fingerprint"),
                  "fingerprints")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")
    prints = stored(docs.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct_fingerprints")
    roots = connected_components(linked_fingerprints(prints.select("fingerprint"), radius))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.drop("first").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").drop("root")
    return docs.join(named, "fingerprint").select("id", "row_key", "fingerprint", "first")


def keep_one_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep the first document of each near-duplicate group, with all its columns; repeated rows stay once."""
    (key,) = free_names(df, "row_key")
    groups = near_duplicate_groups(df, id_col, text_col, shingle, radius)
    kept = groups.filter(F.col("row_key") == F.col("first.row_key")).select(F.col("row_key").alias(key)).distinct()
    return df.withColumn(key, row_key(id_col, text_col)).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("first.id").alias("component_id"))
