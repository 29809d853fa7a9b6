"""Reproducible global shuffle into shards by a format-preserving permutation.

Every row gets a global row number (its rank by a hash of its key columns), and a
Feistel network permutes the numbers 0..n-1. The permuted number gives shard and slot
by a division, so the place of a row can be computed from its number alone, shard
sizes differ by one row at most, and a rerun gives the same shuffle whatever the
number of tasks or the order of the input.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table

#: Row numbers are counted in 2**RANGE_BITS equal ranges of the key hash.
RANGE_BITS = 12
FEISTEL_ROUNDS = 6


def _feistel(number: Column, side: int, seed: int) -> Column:
    """Permute 0..side*side-1: the number's two digits to the base ``side`` pass through Feistel rounds."""
    digits = F.struct(F.call_function("div", number, F.lit(side)).alias("left"),
                      (number % F.lit(side)).alias("right"))
    keys = F.array(*[F.lit(seed * FEISTEL_ROUNDS + i).cast("long") for i in range(FEISTEL_ROUNDS)])

    def mix(pair: Column, key: Column) -> Column:
        scrambled = F.pmod(F.xxhash64(pair["right"], key), F.lit(side))
        return F.struct(pair["right"].alias("left"), ((pair["left"] + scrambled) % F.lit(side)).alias("right"))

    return F.aggregate(keys, digits, mix, lambda pair: pair["left"] * F.lit(side) + pair["right"])


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """A pseudo-random permutation of 0..rows-1 as a column expression.

    The network permutes the next square at or above ``rows``. A result outside the
    range is sent through it again until it falls inside (cycle walking). The walk
    visits each of the few outside numbers once at most, which bounds its length.
    """
    side = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    outside = side * side - rows
    once = _feistel(number, side, seed)
    if outside <= 0:
        return once
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), once,
                       lambda at, _: F.when(at < rows, at).otherwise(_feistel(at, side, seed)))
    return F.when(once < rows, once).otherwise(walk)


def shuffle_into_shards(df: DataFrame, num_shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to num_shards-1) and ``slot`` (0, 1, ... in each shard) to every row.

    ``keys`` are the columns that tell rows apart; they may hold nulls and repeats. Rows
    equal in all keys take neighbouring row numbers in any order. Existing columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    key_hash, key_range, number = free_names(df, "key_hash", "key_range", "row_number")
    keyed = (df.withColumn(key_hash, F.xxhash64(*[F.col(k) for k in keys]))
             .withColumn(key_range, F.shiftrightunsigned(F.col(key_hash), 64 - RANGE_BITS).cast("int")))
    counts = dict(keyed.groupBy(key_range).count().collect())  # one row per range at most
    sizes = [counts.get(i, 0) for i in range(2 ** RANGE_BITS)]
    starts = F.split(F.lit(",".join(map(str, accumulate(sizes, initial=0)))), ",").cast("array<bigint>")
    in_range = Window.partitionBy(key_range).orderBy(key_hash, *keys)
    place = permuted(F.col(number), sum(sizes), seed)
    return (keyed.withColumn(number, F.get(starts, F.col(key_range)) + F.row_number().over(in_range) - 1)
            .withColumn(number, place)
            .withColumn("shard", (F.col(number) % num_shards).cast("int"))
            .withColumn("slot", F.call_function("div", F.col(number), F.lit(num_shards)).cast("long"))
            .drop(key_hash, key_range, number))


def document_shards(spark: SparkSession, tables_dir: str, num_shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum.

    The size counts the UTF-8 bytes of the text plus an eight-byte length; a null text
    counts as empty. Sharding follows the ``rows`` law: shard sizes differ by one at most.
    """
    text = F.coalesce("text", F.lit(""))
    slim = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(slim, num_shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
