"""Keep the month aggregates current while staging facts arrive, however late.

Each micro-batch of action amounts is staged against the static source tables. The
months it touches (including months a re-staged fact left) are rebuilt whole: their
facts and aggregates are written under the batch id, and a list of the touched months,
written last, makes them the current version. A batch reads and writes only these
months, besides the ids of earlier facts. A batch replayed after a restart overwrites
its own output: nothing is lost or counted twice. No watermark: an old month is simply
rebuilt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from allocstar.functions.dates import date_of_day_id, month_id
from allocstar.operators import aggregates as agg
from allocstar.operators import staging as stg
from allocstar.operators.warehouse import AllocationWarehouse
from allocstar.streaming.replaced import ReplacedPartitions

MONTH_COLUMNS = ["period_id", *stg.GROUP_KEYS, *agg.MEASURES]


class MonthAggregateMaintainer:
    """The ``foreachBatch`` function and the state folders it owns under ``root``."""

    def __init__(self, spark: SparkSession, wh: AllocationWarehouse, root: str):
        self.spark = spark
        self.wh = wh
        self.root = root.rstrip("/")
        self.months = ReplacedPartitions(spark, f"{self.root}/facts", "period_id")

    def _versions(self, before: int | None = None) -> DataFrame:
        """The newest batch that rebuilt each month."""
        touched = self.spark.read.parquet(f"{self.root}/touched")
        if before is not None:
            touched = touched.where(F.col("batch_id") < before)
        return touched.groupBy("period_id").agg(F.max("batch_id").alias("batch_id"))

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def process(self, amounts: DataFrame, batch_id: int) -> None:
        self.months.begin_batch(batch_id)
        t = self.wh.t
        staged = stg.stage_resource_actions(amounts, t.alloc_actions, t.alloc_requests, t.alloc_people,
                                            t.lookup_codes, self.wh.process, self.wh.tz)
        new = self._write(staged.withColumn("period_id", month_id(date_of_day_id(F.col("day_id")))), "arrived", batch_id)
        ids, months, rebuilt = new.select("action_resource_id"), new.select("period_id"), new
        if batch_id > 0:
            schema = StructType([*new.schema.fields, StructField("batch_id", IntegerType())])
            facts = self.spark.read.schema(schema).parquet(f"{self.root}/facts")
            current = facts.join(self._versions(before=batch_id), ["period_id", "batch_id"], "left_semi")
            months = months.union(current.join(ids, "action_resource_id", "left_semi").select("period_id"))
        dirty = self._write(months.distinct(), "dirty", batch_id)
        if batch_id > 0:
            kept = current.join(dirty, "period_id", "left_semi").join(ids, "action_resource_id", "left_anti")
            rebuilt = new.unionByName(kept.select(new.columns))
        path = f"{self.root}/facts/batch_id={batch_id}"
        rebuilt.hint("rebalance", "period_id").write.mode("overwrite").partitionBy("period_id").parquet(path)
        rebuilt = self.spark.read.schema(new.schema).parquet(path).drop("period_id")
        self._write(agg.aggregate_by_period(self.wh.facts_from(rebuilt), units=("month",)).select(*MONTH_COLUMNS),
                    "months", batch_id)
        self._write(dirty, "touched", batch_id)
        self.months.wrote(batch_id, [r[0] for r in dirty.collect()])  # as many as calendar months

    def latest(self) -> DataFrame:
        """The current month aggregates; empty before the first batch."""
        try:
            versions = self._versions()
        except AnalysisException:
            empty = agg.aggregate_by_period(self.wh.facts.limit(0), units=("month",))
            return empty.select(*MONTH_COLUMNS)
        months = self.spark.read.parquet(f"{self.root}/months")
        return months.join(versions, ["period_id", "batch_id"], "left_semi").select(*MONTH_COLUMNS)


def stream_action_aggregates(spark: SparkSession, wh: AllocationWarehouse, amounts_dir: str, checkpoint: str,
                             root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream action amounts from ``amounts_dir`` (Parquet files) until all have been applied;
    return the current month aggregate."""
    schema = wh.t.alloc_amounts.schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(amounts_dir))
    maintainer = MonthAggregateMaintainer(spark, wh, root)
    query = (stream.writeStream.foreachBatch(maintainer.process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return maintainer.latest()
