"""Turn raw documents into a sharded training corpus.

Each stage takes the documents that the one before it kept. Between stages they are
written to the shared work folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table, stored, word_count
from allocstar.llm.decontamination import drop_contaminated
from allocstar.llm.mixing import mix_documents, weighted_targets
from allocstar.llm.quality import keep_good
from allocstar.llm.sharding import shuffle_into_shards
from allocstar.llm.simhash import keep_one_of_each_group

SHARDS = 24


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the weighted source mix; one that the mix takes several times comes as often."""
    (copies,) = free_names(docs, "copies")
    mixed = mix_documents(docs, F.array("source"), word_count(F.col("text")), weighted_targets, ["doc_id", "text"], copies_col=copies)
    repeated = mixed.filter(F.col(copies) > 0).withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies))))
    return repeated.select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in shuffled shards, with shard and slot."""
    return shuffle_into_shards(docs, SHARDS, ["doc_id", "text"])


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
