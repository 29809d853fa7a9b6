"""Access to the raw input tables stored as Parquet, one folder per table set."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "log_lines", "json_logs", "account_sheets", "id_maps", "alloc_people", "alloc_requests",
    "alloc_actions", "alloc_amounts", "alloc_resources", "lookup_codes", "cloud_funds", "cloud_spend",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened input tables of one table set (a folder of ``NAME.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            df = read_table(self.spark, self.base_dir, name)
            if name == "lookup_codes":
                # (kind, code_id) identifies a code; drop resent copies.
                df = df.dropDuplicates(["kind", "code_id"])
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    def codes(self, kind: str) -> DataFrame:
        """One kind of the small, fixed code lists (safe to broadcast)."""
        return F.broadcast(self.lookup_codes.where(F.col("kind") == kind))
