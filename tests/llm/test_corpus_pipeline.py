from pyspark.sql import functions as F

import corpus_pipeline
from allocstar.llm.line_dedup import remove_repeated_lines

#: Names that the operators give to columns of their own.
INNER_NAMES = ["copies", "cut", "found", "document", "window", "pattern", "words", "size_class", "bin", "whole", "last_bin", "row_key", "score",
               "fingerprint", "first", "id", "node", "root", "seed", "item_id", "start", "label_id", "place", "hash", "at", "size", "runs"]


def test_stages_keep_columns_and_yield_even_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns and docs.count() > 0, name
    sharded = corpus_pipeline.run(spark, sf001)
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == docs.count()


def test_stages_take_empty_and_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert corpus_pipeline.run(spark, odd).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_columns_may_bear_the_names_of_inner_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("*", *[F.lit("x").alias(name) for name in INNER_NAMES])
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf001)
        assert kept.columns[:len(docs.columns)] == docs.columns, name
        assert 0 < kept.count() == kept.where(" and ".join(f"`{c}` = 'x'" for c in INNER_NAMES)).count(), name
    assert remove_repeated_lines(docs).count() == docs.count()
