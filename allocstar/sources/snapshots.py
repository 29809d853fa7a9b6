"""Tables that are rebuilt as a whole while reports still read them.

Each build goes to a folder of its own. A list of builds, to which one row is appended
once the data is complete, names the newest one. A reader keeps the build it started
with, and a build that fails leaves the last one in place. Older builds may be deleted
when nothing reads them any more.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _newest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest build."""
    try:
        builds = spark.read.schema("number long, name string").parquet(f"{root}/builds")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return builds.agg(F.max(F.struct("number", "name"))).first()[0]


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write a table as the newest build under ``root`` and return it as written."""
    spark = df.sparkSession
    name = uuid.uuid4().hex
    df.write.parquet(f"{root}/data/{name}")
    newest = _newest(spark, root)
    row = spark.range(1).select(F.lit(newest[0] + 1 if newest else 1).cast("long").alias("number"), F.lit(name).alias("name"))
    row.write.mode("append").parquet(f"{root}/builds")
    return spark.read.schema(df.schema).parquet(f"{root}/data/{name}")


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest build under ``root``; None before the first one."""
    newest = _newest(spark, root)
    return spark.read.parquet(f"{root}/data/{newest[1]}") if newest else None
