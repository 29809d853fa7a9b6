"""Keep job facts and daily usage current while log files of all sites arrive.

A batch of new files is normalised like a nightly ingest. Its jobs fall into days of
submission; the newest copies of these days' jobs, old and new, replace what was stored
for them. Usage is kept as what the jobs of each day of submission add to each day of
running, so that it is replaced with them and still adds up. Which copy of a job stays
depends on the copies alone, so files may arrive in any order.

Everything a batch writes lies under its number. Its list of days, written last, makes
them current. A batch that is repeated after a stop therefore overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.operators import jobs as jb
from allocstar.operators.feeds import FeedResult
from allocstar.sources.sinks import write_partitions
from allocstar.streaming.replaced import ReplacedPartitions, remove_folder

#: Stored copies of jobs; the folders of a batch and a day of submission add these two.
COPIES = """resource string, job_id string, submit timestamp_ntz, file_date date, seq bigint, source_file string, start timestamp_ntz,
    end timestamp_ntz, account string, user string, queue string, state string, nodes bigint, cores bigint, gpus bigint, qos string,
    node_list string, submit_day string"""
USAGE = "resource string, day date, submit_day string, jobs bigint, core_hours double, gpu_hours double"
#: Days of jobs without a readable time of submission.
NO_DAY = "none"


class JobFactMaintainer:
    """The ``foreachBatch`` function and the tables it owns under ``root``.

    ``normalise`` turns the rows of a batch and a folder for its intermediate tables into
    the records of all feeds.
    """

    def __init__(self, spark: SparkSession, root: str, normalise: Callable[[DataFrame, str], list[FeedResult]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.normalise = normalise
        self.days = ReplacedPartitions(spark, f"{self.root}/jobs", "submit_day")

    def _newest(self, before: int | None = None) -> DataFrame | None:
        """The batch that holds each day; None before the first one."""
        try:
            days = self.spark.read.schema("submit_day string, batch_id int").parquet(f"{self.root}/days")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        days = days if before is None else days.where(F.col("batch_id") < before)
        return days.groupBy("submit_day").agg(F.max("batch_id").alias("batch_id"))

    def _stored(self, table: str, schema: str, newest: DataFrame) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, batch_id int").parquet(f"{self.root}/{table}")
        return rows.join(newest, ["batch_id", "submit_day"], "left_semi").drop("batch_id")

    def process(self, arrived: DataFrame, batch_id: int) -> None:
        """Add a batch of new files."""
        self.days.begin_batch(batch_id)
        # every use of a streamed batch reads all its files again, and each feed has its own
        raw_path = f"{self.root}/raw/batch_id={batch_id}"
        write_partitions(arrived, raw_path, "feed")
        feeds = self.normalise(self.spark.read.schema(arrived.schema).parquet(raw_path), f"{self.root}/arrived/batch_id={batch_id}")
        day = F.coalesce(F.date_format("submit", "yyyy-MM-dd"), F.lit(NO_DAY))
        jobs = jb.latest_copies(jb.union_job_feeds([r.output for r in feeds]), jb.MORE_COLUMNS).withColumn("submit_day", day)
        new_path = f"{self.root}/new/batch_id={batch_id}"
        jobs.write.mode("overwrite").parquet(new_path)
        new = self.spark.read.schema(COPIES).parquet(new_path)
        day_names = [r[0] for r in new.select("submit_day").distinct().collect()]  # as many as calendar days
        days = self.spark.createDataFrame([(d,) for d in day_names], "submit_day string")
        newest = self._newest(before=batch_id)
        if newest is not None:
            known = self._stored("jobs", COPIES, newest.join(days, "submit_day", "left_semi"))
            jobs = jb.latest_copies(new.unionByName(known), jb.MORE_COLUMNS).withColumn("submit_day", day)
        else:
            jobs = new
        path = f"{self.root}/jobs/batch_id={batch_id}"
        jobs.hint("rebalance", "submit_day").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("submit_day").parquet(path)
        current = self.spark.read.schema(COPIES).parquet(path)
        jb.usage_by_day(current, "submit_day").write.mode("overwrite").parquet(f"{self.root}/usage/batch_id={batch_id}")
        days.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/days/batch={batch_id}")
        self.days.wrote(batch_id, day_names)
        for path in (raw_path, new_path):
            remove_folder(self.spark, path)

    def facts(self) -> DataFrame:
        """The current job facts."""
        return jb.with_durations(self._stored("jobs", COPIES, self._newest())).select(*jb.JOB_COLUMNS, *jb.MORE_COLUMNS)

    def usage(self) -> DataFrame:
        """The current jobs, core hours and GPU hours per resource and day."""
        return self._stored("usage", USAGE, self._newest()).groupBy("resource", "day").agg(*[F.sum(c).alias(c) for c in ("jobs", "core_hours", "gpu_hours")])

    def rejects(self) -> DataFrame:
        """Short lines and undecodable documents of all files so far."""
        return self.spark.read.schema("feed string, source_file string, line_no int, reason string").parquet(f"{self.root}/arrived/*/rejects")


LINES = "feed string, source_file string, line_no int, line string"
DOCUMENTS = "feed string, source_file string, file_id long, body string"


def stream_job_facts(maintainer: JobFactMaintainer, lines_dir: str, documents_dir: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Add all files that have arrived since the last run: Parquet files of log lines and of JSON documents.

    A log file's lines have to arrive together.
    """
    read = lambda schema, folder: maintainer.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    arriving = read(LINES, lines_dir).unionByName(read(DOCUMENTS, documents_dir), allowMissingColumns=True)
    query = arriving.writeStream.foreachBatch(maintainer.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
