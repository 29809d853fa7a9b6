import random

from pyspark.sql import functions as F

from allocstar.llm import quality


def sample(spark, n=400):
    """Made-up prose and three kinds of junk."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["an", "the", "ro", "mi", "la", "st", "en"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        junk = [" ".join(words).capitalize() + ".", " ".join(w.upper() + "!!" for w in words), " | ".join(words), " ".join(w + "%%%" for w in words)]
        rows.append((i, junk[0] if i % 2 else junk[1 + i // 2 % 3], i % 2))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "a b c.", "x"), (n, None, "x"), (n + 1, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (n, None), (n, 1)], "doc_id long, quality int")
    return docs, labels, {i: q for i, _, q in rows}


def test_held_out_documents_are_told_apart(spark):
    docs, labels, truth = sample(spark)
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), quality.fit_to_labels(docs, labels)).alias("p")).collect()
    test = [r for r in scored if r["held_out"] and r["doc_id"] in truth]
    assert len(test) > 50
    assert sum((r["p"] >= 0.3) == truth[r["doc_id"]] for r in test) >= 0.97 * len(test)
    assert all(0 <= r["p"] <= 1 for r in scored)


def test_rejected_documents_go_and_columns_stay(spark):
    docs, labels, truth = sample(spark)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert abs(kept.count() - sum(truth.values())) < 12
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_an_id_on_many_rows_teaches_once(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(quality, "TRAIN_ROWS", 10)
    monkeypatch.setattr(quality, "train", taught.extend)
    ids = spark.range(30)
    first = ids.orderBy(F.xxhash64("id")).first()["id"]
    rows = ids.union(spark.range(40).select(F.lit(first))).select("id", F.concat(F.lit("text "), "id").alias("text"), F.lit(1).alias("label"))
    quality.fit(rows, "id", "text", "label")
    assert len(taught) == 10
    assert len({numbers.tobytes() for numbers, _, _ in taught}) == 10
