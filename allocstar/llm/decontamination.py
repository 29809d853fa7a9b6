"""Find benchmark passages in training documents by spaced-seed hashing.

A seed is a mask over ten tokens that ignores some positions, so a passage still hits
after words in those positions were replaced. Hits of a document and a benchmark item
on the same diagonal are verified by counting equal tokens around them.

Places of one seed that lie close together count as one stretch, in documents and items.
A text that repeats a word or a short phrase thousands of times then joins as a few rows,
which stand for a band of neighbouring diagonals; all of them are verified.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table, row_key, stored

TOKEN = re.compile(r"\w+")
#: 1: the token counts; 0: any token will do. Whichever two of 13 tokens differ, one of these masks fits beside them.
MASKS = ("1111011011", "1101110111", "1011101101", "1100101111", "1011110011", "1111010111")
SPAN = len(MASKS[0])
#: An overlap has so many tokens (or all of a shorter item), and so large a share of them is equal.
OVERLAP, EQUAL = 13, 0.8
#: Bits of the filter that keeps hopeless document seeds out of the join; its size is fixed.
FILTER_BITS = 1 << 26
#: Tokens that are compared at once, and tokens of documents that are hashed at once (a longer document is hashed whole).
CELLS, TOGETHER = 1 << 21, 1 << 16
#: Factors of the tokens of a seed, by their places in the mask.
POWERS = np.array([pow(0x2545F4914F6CDD1D, k + 1, 1 << 64) for k in range(OVERLAP)], dtype=np.uint64).view(np.int64)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text."""
    found = TOKEN.findall((text or "").lower())
    return np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in found), dtype=np.int64, count=len(found))


def short_masks(length: int) -> list[str]:
    """Masks over a whole item that is shorter than an overlap.

    From ten tokens on, two may differ: of four parts of the item two stay untouched then,
    so there is a mask for each two parts. Shorter items only count word for word.
    """
    if length < SPAN:
        return ["1" * length]
    part = [i * 4 // length for i in range(length)]
    return ["".join("01"[p in kept] for p in part) for kept in combinations(range(4), 2)]


def masked(words: np.ndarray, masks: Sequence[str] = MASKS) -> Iterator[tuple[int, np.ndarray]]:
    """For each mask its length and the hash of the tokens that count, at every place where the mask fits."""
    for mask in masks:
        positions = max(0, len(words) - len(mask) + 1)
        found = np.full(positions, zlib.crc32(mask.encode()), dtype=np.int64)
        for k, counts in enumerate(mask):
            if counts == "1":
                found += words[k:k + positions] * POWERS[k]
        found ^= found >> 29
        found *= POWERS[0]
        yield len(mask), found ^ (found >> 32)


def seeds(words: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of a text under all masks, and the token where each begins; a text shorter than a mask has none of it."""
    hashes = [found for _, found in masked(words, masks)]
    return np.concatenate(hashes), np.concatenate([np.arange(len(found)) for found in hashes])


def stretches(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, first and last place of each stretch in which a seed comes back within a mask's length."""
    order = np.lexsort((places, hashes))
    hashes, places = hashes[order], places[order]
    ends = (hashes[1:] != hashes[:-1]) | (places[1:] - places[:-1] > SPAN)
    first, last = np.flatnonzero(np.r_[True, ends][:len(places)]), np.flatnonzero(np.r_[ends, True][:len(places)])
    return hashes[first], places[first], places[last]


def _places(seed: Column) -> list[Column]:
    """The two bits of the filter that stand for a seed."""
    return [seed.bitwiseAND(FILTER_BITS - 1), F.shiftright(seed, 32).bitwiseAND(FILTER_BITS - 1)]


def _build_filter(wanted: DataFrame) -> np.ndarray:
    """The filter as 32-bit words, put together from one row for each word in use."""
    bits = wanted.select(F.explode(F.array(*_places(F.col("seed")))).alias("bit"))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 32).cast("int"))
    words = bits.groupBy(F.shiftright("bit", 5).alias("word")).agg(F.bit_or(value).alias("bits"))
    known = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    for word, set_bits in words.toLocalIterator():
        known[word] = set_bits
    return known


def _in_filter(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the seeds that may be benchmark seeds; none of those is missed."""
    at = np.arange(len(hashes))
    for shift in (0, 32):
        bit = (hashes[at] >> shift) & (FILTER_BITS - 1)
        at = at[(known[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool)]
    return at


def _seed_hits(texts: list[np.ndarray], known: np.ndarray, masks: Sequence[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, seeds and their places of each text that may hold benchmark seeds."""
    lengths = np.array([len(t) for t in texts])
    ends, flow = np.cumsum(lengths), np.concatenate(texts)
    hashes, places = [], []
    for width, found in masked(flow, masks):
        at = _in_filter(known, found)
        at = at[at + width <= ends[np.searchsorted(ends, at, "right")]]  # not across the end of a text
        hashes.append(found[at])
        places.append(at)
    found, at = np.concatenate(hashes), np.concatenate(places)
    owner = np.searchsorted(ends, at, "right")
    for i in np.unique(owner):
        yield int(i), found[owner == i], at[owner == i] - (ends[i] - lengths[i])


def _benchmark_tokens(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Tokens of each different benchmark text that has any, under its smallest id."""

    @F.pandas_udf("array<long>")
    def tokenised(texts: pd.Series) -> pd.Series:
        return texts.map(tokens)

    return (benchmark.select(F.col(id_col).alias("item_id"), tokenised(text_col).alias("item"))
            .filter(F.size("item") > 0).groupBy("item").agg(F.min("item_id").alias("item_id")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Every document that holds a passage of a benchmark item.

    A passage is an overlap of at least 13 tokens, or a whole item of 10 to 12, with at
    least 80% equal tokens in their places, or a shorter item word for word; case and punctuation don't matter. Returns one
    row for each document, item and passage: ``id``, ``row_key`` (a hash of id and text),
    ``item_id``, ``start`` (the token of the document where the item begins, below 0 if the
    item's start is cut off) and ``equal_tokens``. Where an item fits at several neighbouring
    places, as in a text of one repeated word, the best one stands for all (ties: the first). Equal benchmark texts count as one, under
    their smallest id. Null and empty texts hold nothing.
    """
    spark = docs.sparkSession
    items = stored(_benchmark_tokens(benchmark, "item_id", "text"), "benchmark_tokens")

    @F.pandas_udf("array<struct<seed: long, first: int, last: int>>")
    def seeded(words: pd.Series) -> pd.Series:
        return words.map(lambda w: [tuple(map(int, stretch)) for stretch in zip(*stretches(*seeds(
            np.asarray(w), MASKS if len(w) >= OVERLAP else short_masks(len(w)))))])

    wanted = stored(items.select("item_id", F.explode(seeded("item")).alias("s"))
                    .select("s.seed", "item_id", F.col("s.first").alias("item_first"), F.col("s.last").alias("item_last")), "benchmark_seeds")
    shared = spark.sparkContext.broadcast(_build_filter(wanted))
    short = items.select(F.size("item").alias("length")).filter(F.col("length") < OVERLAP).distinct().collect()
    masks = [*MASKS, *(mask for r in short for mask in short_masks(r["length"]))]

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows, open_, size = [], [], 0

            def close() -> None:
                rows.extend((*open_[i], *stretches(found, places))
                            for i, found, places in _seed_hits([words for _, _, words in open_], known, masks))

            for row in zip(batch["id"], batch["row_key"], map(tokens, batch["text"])):
                if open_ and size + len(row[2]) > TOGETHER:
                    close()
                    open_, size = [], 0
                open_.append(row)
                size += len(row[2])
            if open_:
                close()
            yield pd.DataFrame(rows, columns=["id", "row_key", "words", "seeds", "firsts", "lasts"])

    keyed = docs.select(F.col(id_col).cast("string").alias("id"), row_key(id_col, text_col).alias("row_key"),
                        F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType
    suspects = stored(keyed.mapInPandas(
        hits, "id string, row_key long, words array<long>, seeds array<long>, firsts array<int>, lasts array<int>"), "seed_hits")
    hit = suspects.select("row_key", F.explode(F.arrays_zip("seeds", "firsts", "lasts")).alias("hit")).select(
        "row_key", F.col("hit.seeds").alias("seed"), "hit.firsts", "hit.lasts")
    ranges = hit.join(wanted, "seed").select("row_key", "item_id", (F.col("firsts") - F.col("item_last")).alias("low"),
                                             (F.col("lasts") - F.col("item_first")).alias("high"))
    # Ranges of diagonals that overlap or touch become one band.
    earlier = Window.partitionBy("row_key", "item_id").orderBy("low", "high")
    apart = F.col("low") > F.max("high").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + 1
    bands = (ranges.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("band", F.sum("apart").over(
        earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("row_key", "item_id", "band").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    # Only the part of the document beside the item goes into the comparison.
    first = F.greatest("low", F.lit(0))
    beside = F.slice("words", first + 1, F.greatest(F.col("high") + F.size("item") - first, F.lit(0)))
    texts = suspects.select("id", "row_key", "words").dropDuplicates(["row_key"])
    aligned = (bands.join(items, "item_id").join(texts, "row_key")
               .select("id", "row_key", "item_id", "low", "high", "item", beside.alias("beside")))

    @F.pandas_udf("start int, equal_tokens int")
    def best(item: pd.Series, beside: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_best_overlap(*x) for x in zip(item, beside, low, high)], columns=["start", "equal_tokens"])

    return (aligned.withColumn("best", best("item", "beside", "low", "high")).filter("best.equal_tokens > 0")
            .select(F.col("id").cast(kind).alias("id"), "row_key", "item_id", "best.start", "best.equal_tokens"))


def _best_overlap(item: np.ndarray, beside: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """The diagonal from ``low`` to ``high`` with most equal tokens among those that hold an overlap, and their number (else 0)."""
    item, lead = np.asarray(item), max(0, -low)
    text = np.full(high - low + len(item), -1, dtype=np.int64)
    text[lead:lead + len(beside)] = beside
    width = min(OVERLAP, len(item))
    needed = (EQUAL if width >= SPAN else 1) * width
    diagonals, found = np.lib.stride_tricks.sliding_window_view(text, len(item)), (low, 0)
    step = max(1, CELLS // len(item))
    for i in range(0, len(diagonals), step):
        same = diagonals[i:i + step] == item
        sums = np.zeros((len(same), len(item) + 1), dtype=np.int32)
        np.cumsum(same, axis=1, out=sums[:, 1:])
        equal = np.where((sums[:, width:] - sums[:, :-width]).max(axis=1) >= needed, sums[:, -1], 0)
        if equal.max() > found[1]:
            found = low + i + int(equal.argmax()), int(equal.max())
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the documents without a benchmark passage, with all their columns."""
    (key,) = free_names(docs, "row_key")
    found = benchmark_overlaps(docs, benchmark, id_col, text_col).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key(id_col, text_col)).join(found, key, "left_anti").drop(key)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and places."""
    found = benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "start", "equal_tokens")
