"""Text quality score: logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table

#: Features are hashed into so many weights.
WEIGHTS = 1 << 18
#: Labelled documents that the classifier is fitted on at most, chosen by a hash of their ids.
TRAIN_ROWS = 8000
EPOCHS = 3
#: FTRL-proximal: learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.005, 0.01

SMALL = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+")
LARGE = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")
DIGITS = re.compile(r"\d+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text: feature numbers and values.

    Words count as written and as a shape (letters and digits folded, so that ``THE!!``
    and ``ERTH!!`` agree); a word equal to the one before has a shape of its own. The value
    of a feature is the square root of its share of the text, so length doesn't matter.
    """
    text = text or ""
    words = np.fromiter(map(zlib.crc32, text.encode("utf-8", "surrogatepass").split()), dtype=np.int64)
    folded = DIGITS.sub("0", LARGE.sub("AA", SMALL.sub("a", text))).encode("utf-8", "surrogatepass").split()
    shapes = np.fromiter(map(zlib.crc32, folded), dtype=np.int64)
    if len(words) == 0:
        return np.zeros(1, dtype=np.int32), np.ones(1, dtype=np.float32)
    shapes[1:][words[1:] == words[:-1]] = 1
    grams = [words * 2, shapes * 2 + 1, words[:-1] * 0x9E3779B1 + words[1:] * 2, shapes[:-1] * 0x85EBCA6B + shapes[1:] * 2 + 1]
    mixed = np.concatenate(grams) * 0x2545F4914F6CDD1D
    numbers, counts = np.unique((mixed >> 40) & (WEIGHTS - 1), return_counts=True)
    return numbers.astype(np.int32), np.sqrt(counts / len(words)).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights of a logistic regression after a few passes of follow-the-regularised-leader updates."""
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for numbers, values, label in examples:
            zi, ni = z[numbers], n[numbers]
            w = weights(zi, ni)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            grown = ni + gradient ** 2
            z[numbers] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / ALPHA * w
            n[numbers] = grown
    return weights(z, n).astype(np.float32)


def first_ids(ids: DataFrame) -> DataFrame:
    """At most ``TRAIN_ROWS`` different values of a table's only column, by their hash."""
    (name,) = ids.columns
    return ids.distinct().orderBy(F.xxhash64(name), name).limit(TRAIN_ROWS)


def fit_rows(examples: DataFrame) -> np.ndarray:
    """Train on one row of each ``id``, with its ``text`` and ``label``; without rows, all weights are zero."""

    @F.pandas_udf("numbers binary, shares binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[x.tobytes() for x in features(t)] for t in texts], columns=["numbers", "shares"])

    rows = (examples.groupBy(F.xxhash64("id").alias("place"), "id").agg(F.min(F.struct(F.xxhash64("text"), F.col("label").cast("int").alias("label"), "text")).alias("row"))
            .select("place", "row.label", hashed("row.text").alias("x")).collect())
    ordered = sorted((r["place"], bytes(r["x"]["numbers"]), bytes(r["x"]["shares"]), r["label"]) for r in rows)
    return train([(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32), label) for _, i, v, label in ordered])


def fit(labelled: DataFrame, id_col: str, text_col: str, label_col: str) -> np.ndarray:
    """Train on one labelled text of each of at most ``TRAIN_ROWS`` ids."""
    known = labelled.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    chosen = first_ids(known.select("id")).withColumnRenamed("id", "chosen_id")
    return fit_rows(known.join(F.broadcast(chosen), F.col("id") == F.col("chosen_id"), "left_semi"))


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is good, as a sparse dot product; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        sums = np.array([weights[i] @ v for i, v in map(features, texts)], dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training: one in five by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the labelled documents that aren't held out. Rows without an id or label teach nothing.

    The ids are chosen before any text is read, so only the chosen texts move. Of
    several labels of an id, the lowest counts.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("label_id")).agg(F.min("quality").alias("label"))
    seen = docs.select(F.col("doc_id").alias("id"), "text").filter(F.col("id").isNotNull() & ~held_out(F.col("id")))
    chosen = first_ids(seen.select("id").join(known, F.col("id") == F.col("label_id"), "left_semi")).withColumnRenamed("id", "label_id")
    return fit_rows(seen.join(F.broadcast(chosen.join(known, "label_id")), F.col("id") == F.col("label_id")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Drop the documents that the classifier rejects; all columns stay.

    Null texts are scored like empty ones, rows with a null id like any other. Without
    labels every document has the score 0.5 and stays.
    """
    (name,) = free_names(docs, "score")
    return docs.withColumn(name, score(F.col("text"), fit_to_labels(docs, labels))).filter(F.col(name) >= threshold).drop(name)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = fit_to_labels(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
