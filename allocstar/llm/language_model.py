"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its add-one frequency, its
maximum-likelihood frequency, and its maximum-likelihood frequency after the word before
it. The weights depend on how often that context was seen. Expectation-maximisation
learns them on held-out training documents, with counts from the other ones.

Counting moves each n-gram once per chunk of documents: a chunk sends its sorted
different n-grams, range by range, to where they are summed over all chunks, and gets the
sums back in the same order. No task sees the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import read_table, stored

#: UTF-8 bytes of text in a chunk, on average.
CHUNK_BYTES = 8 << 20
#: Keys of n-grams, and how many of them stand for single words.
ALL_KEYS, WORD_KEYS = np.uint64(1 << 56), np.uint64(1 << 53)
#: Tokens whose probabilities are worked out at once.
STRETCH = 1 << 18
#: Contexts are grouped by the binary logarithm of their count, up to 2**(BUCKETS - 2).
BUCKETS = 34
#: Held-out probabilities are summed up on a grid with so many steps per factor of ten.
GRID_STEPS, GRID_DECADES = 10, 13
EM_ROUNDS = 60
#: Texts in the held-out part of the training set, by the remainder of the id's checksum.
LEARN, TUNE, TEST = "learn", "tune", "test"


def part_of(doc_id: Column) -> Column:
    """Which documents teach counts, tune the weights or only get scores, by a checksum of the id mod 7."""
    rest = F.coalesce(F.crc32(doc_id.cast("string")) % 7, F.lit(0))
    return F.when(rest == 2, TEST).when(rest == 3, TUNE).otherwise(LEARN)


class Grams:
    """The n-grams of a chunk's texts: every token with its context, and the sorted different keys.

    Keys have 56 bits. Those below ``WORD_KEYS`` stand for words, the others for pairs of words.
    """

    def __init__(self, texts: pd.Series):
        end, start = xxhash.xxh64_intdigest(b" end"), xxhash.xxh64_intdigest(b" start")
        hashed = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            hashed.append(np.fromiter([start, *map(xxhash.xxh64_intdigest, words), end], dtype=np.uint64, count=len(words) + 2))
        self.lengths = np.array([len(h) - 1 for h in hashed])
        flow = np.concatenate(hashed)
        del hashed
        first = np.zeros(len(flow), dtype=bool)
        first[np.concatenate([[0], np.cumsum(self.lengths[:-1] + 1)])] = True
        words, every = _numbered(flow % WORD_KEYS)
        flow = (flow[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ flow[1:] >> np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
        pairs, self.pair = _numbered(flow[~first[1:]] % (ALL_KEYS - WORD_KEYS) + WORD_KEYS)
        self.keys = np.concatenate([words, pairs])
        self.pair += np.int32(len(words))
        self.word, self.context, self.starts = every[~first], every[np.r_[~first[1:], False]], every[first]

    def counts(self) -> np.ndarray:
        """How often each key occurs."""
        return sum(np.bincount(x, minlength=len(self.keys)) for x in (self.word, self.pair, self.starts)).astype(np.int32)

    def estimates(self, counts: np.ndarray, tokens: int, types: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For a stretch of tokens at a time: their context buckets, and their probabilities by each estimate."""
        for i in range(0, len(self.word), STRETCH):
            at = slice(i, i + STRETCH)
            word, context, pair = counts[self.word[at]], counts[self.context[at]], counts[self.pair[at]]
            bucket = np.minimum(np.frexp(context.astype(np.float64))[1], BUCKETS - 1)
            yield at, bucket, np.stack([(word + 1) / (tokens + types + 1), word / max(tokens, 1), pair / np.maximum(context, 1)])


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted different keys, and the place of each key among them."""
    different, place = np.unique(keys, return_inverse=True)
    return different, place.astype(np.int32)


def _pack(keys: np.ndarray) -> bytes:
    """Byte planes of sorted keys; the upper ones hardly change and compress well."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def count_grams(chunked: DataFrame, chunks: int) -> DataFrame:
    """For each chunk and key range, the counts of the chunk's keys over all documents.

    ``learned`` and ``tuned`` are counts in the two parts of the training set. ``totals``
    holds their tokens and different tokens, once for each key range: learned tokens,
    learned types, training tokens, training types.
    """

    def ask(chunk: pd.DataFrame) -> pd.DataFrame:
        grams, part = Grams(chunk["text"]), chunk["part"].iat[0]
        counts = grams.counts() if part != TEST else np.zeros(len(grams.keys), np.int32)
        ranges = chunks
        cuts = np.searchsorted(grams.keys, np.arange(1, ranges, dtype=np.uint64) * (ALL_KEYS // np.uint64(ranges)))
        rows = [(r, _pack(k), c) for r, (k, c) in enumerate(zip(np.split(grams.keys, cuts), np.split(counts, cuts))) if len(k)]
        return pd.DataFrame(rows, columns=["key_range", "keys", "counts"]).assign(chunk=chunk["chunk"].iat[0], part=part)

    start = np.uint64(xxhash.xxh64_intdigest(b" start")) % WORD_KEYS

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        each = [_unpack(k) for k in asked["keys"]]
        keys, place = np.unique(np.concatenate(each), return_inverse=True)
        counts = np.concatenate(asked["counts"].to_list())
        tuning = np.repeat((asked["part"] == TUNE).to_numpy(), [len(k) for k in each])
        tuned = np.bincount(place, counts * tuning, len(keys)).astype(np.int64)
        learned = np.bincount(place, counts, len(keys)).astype(np.int64) - tuned
        words = (keys < WORD_KEYS) & (keys != start)
        totals = [f(c[words]) for c in (learned, learned + tuned) for f in (np.sum, np.count_nonzero)]
        cuts = np.cumsum([len(k) for k in each])[:-1]
        return asked[["chunk", "part", "key_range"]].assign(
            learned=np.split(learned[place], cuts), tuned=np.split(tuned[place], cuts),
            totals=[[int(t) for t in totals]] + [None] * (len(asked) - 1))

    asked = chunked.groupBy("chunk").applyInPandas(ask, "key_range int, keys binary, counts array<int>, chunk int, part string")
    return stored(asked.groupBy("key_range").applyInPandas(
        answer, "chunk int, part string, key_range int, learned array<long>, tuned array<long>, totals array<long>"), "gram_counts")


def learn_weights(grid: dict[tuple[int, int, int, int], int]) -> np.ndarray:
    """Mixture weights of each context bucket by expectation-maximisation over held-out counts.

    ``grid`` counts the held-out tokens by bucket and step of their three probabilities.
    Buckets without held-out tokens weigh the three estimates alike.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    for bucket in {key[0] for key in grid}:
        cells = [(key[1:], n) for key, n in grid.items() if key[0] == bucket]
        steps, n = np.array([c[0] for c in cells]), np.array([c[1] for c in cells], dtype=np.float64)
        p = np.where(steps < 0, 0.0, 10.0 ** (-np.maximum(steps, 0) / GRID_STEPS))
        w = weights[bucket]
        for _ in range(EM_ROUNDS):
            share = p * w
            w = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
        weights[bucket] = np.maximum(w, [1e-6, 0, 0]) / np.maximum(w, [1e-6, 0, 0]).sum()  # no text gets probability zero
    return weights


def score_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by its log10 probability.

    Words are lower-cased (A-Z) and end at white space; an end token closes each text, so
    null and empty texts have one token. Returns the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word
    frequencies alone) and ``score``. Documents with a null id belong to the training set.
    """
    spark = df.sparkSession
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 7
    docs = df.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), part_of(F.col(id_col)).alias("part"))
    # Tuning documents have chunks of their own, so the weights need a seventh of the texts only.
    spread = {TEST: (0, chunks // 7), TUNE: (chunks // 7, chunks // 7), LEARN: (chunks // 7 * 2, chunks - chunks // 7 * 2)}
    place = F.xxhash64("id", "text")
    chunk = F.coalesce(*[F.when(F.col("part") == p, first + F.pmod(place, F.lit(n))) for p, (first, n) in spread.items()])
    chunked = docs.withColumn("chunk", chunk.cast("int"))
    counts = count_grams(chunked, chunks)
    totals = [t or 0 for t in counts.agg(*[F.sum(F.get("totals", F.lit(i))) for i in range(4)]).first()]

    def joined(answers: pd.DataFrame, *columns: str) -> np.ndarray:
        ordered = answers.sort_values("key_range")
        return sum(np.concatenate(ordered[c].to_list()) for c in columns)

    def tune(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams, found = Grams(chunk["text"]), []
        for _, bucket, p in grams.estimates(joined(answers, "learned"), *totals[:2]):
            steps = np.where(p > 0, np.rint(-np.log10(np.maximum(p, 10.0 ** -GRID_DECADES)) * GRID_STEPS), -1).astype(np.int64)
            cells, n = np.unique(np.vstack([bucket, steps]), axis=1, return_counts=True)
            found.append(pd.DataFrame(cells.T, columns=["bucket", "p0", "p1", "p2"]).assign(n=n))
        return pd.concat(found)

    apart = F.col("part") == TUNE
    held = (chunked.filter(apart).groupBy("chunk").cogroup(counts.filter(apart).groupBy("chunk"))
            .applyInPandas(tune, "bucket int, p0 int, p1 int, p2 int, n long"))
    grid = held.groupBy("bucket", "p0", "p1", "p2").agg(F.sum("n")).collect()  # bounded by the grid
    weights = learn_weights({tuple(row[:4]): row[4] for row in grid})

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(chunk["text"])
        counts = joined(answers, "learned", "tuned")
        owner, known, base, mixed = np.repeat(np.arange(len(chunk)), grams.lengths), *np.zeros((3, len(chunk)))
        for at, bucket, p in grams.estimates(counts, *totals[2:]):
            add = lambda values: np.bincount(owner[at], values, len(chunk))
            known += add(counts[grams.word[at]] > 0)
            base += add(np.log10(p[0]))
            mixed += add(np.log10((weights[bucket].T * p).sum(axis=0)))
        return pd.DataFrame({"id": chunk["id"], "held_out": chunk["part"] == TEST, "n_tokens": grams.lengths, "n_known": known.astype(np.int64),
                             "train_tokens": totals[2], "base_score": base, "score": mixed})

    scored = chunked.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInPandas(
        score, "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("id", F.col("id").cast(df.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(read_table(spark, tables_dir, "documents"))
