"""Normalise a site feed as a stream: each new file is processed once.

The feed normalisation is row-wise plus a stream-static join with the account
map, so the batch code runs unchanged on a file stream. The parquet file sink
and the checkpoint give exactly-once output across restarts;
``trigger(availableNow=True)`` processes what has arrived and stops, which suits
a nightly schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from allocstar.operators.feeds import FeedProfile, normalize_feed

LINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])


def stream_job_feed(spark: SparkSession, source_dir: str, profile: FeedProfile, checkpoint: str, output: str,
                    as_of: str, account_map: DataFrame | None = None, max_files_per_trigger: int = 100,
                    schema: T.StructType = LINE_SCHEMA, source_format: str = "parquet",
                    available_now: bool = True, timeout_seconds: int | None = None) -> DataFrame:
    """Run the feed over every file that has arrived in ``source_dir``; return all output so far."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .format(source_format).load(source_dir))
    result = normalize_feed(stream, profile, as_of, account_map, feed_filter=False)
    writer = (result.output.drop("file_date").writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    return spark.read.parquet(output)
