"""Job facts from streamed files equal those of one batch, whatever the order of the files."""

import os

import pytest
from pyspark.sql import functions as F

from allocstar.plans import jobs
from allocstar.sources.tables import Tables
from allocstar.streaming.job_facts import stream_job_facts


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def deliver(table, folder, part, parts, seed):
    """Append the source files of one part as Parquet files, each whole."""
    chosen = F.pmod(F.xxhash64("feed", "source_file", F.lit(seed)), F.lit(parts)) == part
    table.where(chosen).repartition(3, "feed", "source_file").write.mode("append").parquet(folder)


def test_streamed_facts_equal_the_batch(spark, sf001, scratch, seed=1):
    t = Tables(spark, sf001)
    for part in range(2):  # the second run resumes where the first one stopped
        deliver(t.log_lines.select("feed", "source_file", "line_no", "line"), f"{scratch}/lines", part, 2, seed)
        deliver(t.json_logs.select("feed", "source_file", "file_id", "body"), f"{scratch}/documents", part, 2, seed)
        maintainer = jobs.job_fact_maintainer(spark, f"{scratch}/state", t.account_sheets)
        stream_job_facts(maintainer, f"{scratch}/lines", f"{scratch}/documents", f"{scratch}/checkpoint", files_per_batch=2)
    assert rows(maintainer.facts().drop("qos", "node_list")) == rows(jobs.job_facts(spark, sf001))
    assert rows(maintainer.usage()) == rows(jobs.nightly_job_ingest(spark, sf001))
    last = max(int(r[0]) for r in spark.read.parquet(f"{scratch}/state/days").select("batch_id").distinct().collect())
    before = rows(maintainer.facts())
    maintainer.process(spark.read.parquet(f"{scratch}/lines").limit(0).select("*", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("string").alias("body")), last + 1)
    assert rows(maintainer.facts()) == before
    assert maintainer.rejects().count() == sum(r.rejects.count() for r in jobs.all_feeds(t).values())


def test_a_repeated_batch_changes_nothing_and_replaced_days_go(spark, sf001, scratch):
    """The batches are halves of the log files, added by hand."""
    t = Tables(spark, sf001)
    lines = t.log_lines.select("feed", "source_file", "line_no", "line", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("string").alias("body"))
    late = F.pmod(F.xxhash64("feed", "source_file"), F.lit(2)) == 1
    maintainer = jobs.job_fact_maintainer(spark, f"{scratch}/state", t.account_sheets)
    maintainer.process(lines.where(~late), 0)
    maintainer.process(lines.where(late), 1)
    whole = rows(maintainer.facts())
    maintainer.process(lines.where(late), 1)
    assert rows(maintainer.facts()) == whole
    folders = lambda: len(os.listdir(f"{scratch}/state/jobs/batch_id=0"))
    before = folders()
    maintainer.process(lines.limit(0), 2)
    assert folders() < before and rows(maintainer.facts()) == whole


def test_a_file_that_breaks_its_rules_stops_the_run(spark, scratch):
    """The lines are made up: a queue that the site doesn't have."""
    lines = [("lonestar6", "2025-06-01.txt", 1, "JobID|User|Account|Start|End|Submit|Partition|Timelimit|JobName|State|NNodes|ReqCPUS|NodeList"),
             ("lonestar6", "2025-06-01.txt", 2, "1|u|nairr240000|None|None|2025-06-01T00:00:00|nowhere|1|j|FAILED|1|1|n1")]
    spark.createDataFrame(lines, "feed string, source_file string, line_no int, line string").write.parquet(f"{scratch}/lines")
    spark.createDataFrame([], "feed string, source_file string, file_id long, body string").write.parquet(f"{scratch}/documents")
    sheets = spark.createDataFrame([], "sheet string, row_no long, site_account string, project string")
    with pytest.raises(Exception, match="unknown lonestar6 queue"):
        stream_job_facts(jobs.job_fact_maintainer(spark, f"{scratch}/state", sheets), f"{scratch}/lines", f"{scratch}/documents", f"{scratch}/checkpoint")


def test_a_batch_is_read_once(spark, scratch):
    """The log line is made up. A counter in the batch's plan tells how often its rows are computed."""
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    line = ("vista", "2025-06-01.txt", 1, "1|1|c|q|q|nairr1|g|g|u|u|2025-06-01T00:00:00", None, None)
    schema = "feed string, source_file string, line_no int, line string, file_id long, body string"
    arrived = spark.createDataFrame(spark.sparkContext.parallelize([line], 1).map(counted), schema)
    sheets = spark.createDataFrame([], "sheet string, row_no long, site_account string, project string")
    maintainer = jobs.job_fact_maintainer(spark, f"{scratch}/state", sheets)
    maintainer.process(arrived, 0)
    assert [r["job_id"] for r in maintainer.facts().collect()] == ["1"] and computed.value == 1
