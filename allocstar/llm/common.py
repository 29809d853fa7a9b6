"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.session import fresh_dir

#: A word: a run of anything but the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder of ``NAME.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps then scan the written rows: nothing is computed twice, and a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like the wanted ones that clash with no column of the table."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that tells documents apart by id and text, nulls included."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, text_col)
