"""The nightly job ingest: conservation of hours, reruns, and agreement with the single jobs."""

import os

from pyspark.sql import functions as F

from allocstar.operators import feeds as fd
from allocstar.plans import jobs
from allocstar.session import work_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_core_hours_add_up_to_job_hours(spark, sf001):
    usage = jobs.nightly_job_ingest(spark, sf001)
    facts = jobs.stored_facts(spark, sf001)
    ran = facts.where(F.col("wall_seconds") > 0)
    expected = {r["resource"]: r["h"] for r in ran.groupBy("resource").agg(
        F.sum(F.col("cores") * F.col("wall_seconds") / 3600.0).alias("h")).collect()}
    got = {r["resource"]: r["h"] for r in usage.groupBy("resource").agg(F.sum("core_hours").alias("h")).collect()}
    assert set(got) == {k for k, v in expected.items() if v is not None}
    for resource, hours in got.items():
        assert abs(hours - expected[resource]) <= 1e-6 * max(1.0, abs(expected[resource]))


def test_ingest_facts_equal_the_job_fact_query(spark, sf001):
    jobs.nightly_job_ingest(spark, sf001)
    stored = jobs.stored_facts(spark, sf001)
    assert _rows(stored.drop("qos", "node_list")) == _rows(jobs.job_facts(spark, sf001))


def test_rerun_replaces_outputs(spark, sf001):
    first = _rows(jobs.nightly_job_ingest(spark, sf001))
    files_before = _file_count(work_dir(spark, sf001, "nightly", "normalised"))
    second = _rows(jobs.nightly_job_ingest(spark, sf001))
    assert first == second
    assert _file_count(work_dir(spark, sf001, "nightly", "normalised")) == files_before


def test_published_vista_lines_equal_the_feed(spark, sf001):
    """Each source file's published lines are the feed's kept lines of that file.

    The folder may also hold files of earlier deliveries (a run replaces only the
    files it writes), so the comparison covers the files of this run.
    """
    jobs.nightly_job_ingest(spark, sf001)
    feed = jobs.feed_vista(spark, sf001).select("source_file", F.col("line").alias("value"))
    written = (spark.read.text(work_dir(spark, sf001, "nightly", "normalised", "feed=vista"))
               .select("source_file", "value")
               .join(feed.select("source_file").distinct(), "source_file", "left_semi"))
    assert _rows(written) == _rows(feed)


def _file_count(folder):
    path = folder.removeprefix("file:")
    return sum(len([f for f in files if not f.startswith((".", "_"))]) for _, _, files in os.walk(path))


def test_later_steps_read_only_the_records_they_use(spark, scratch):
    """The log lines are made up: two feeds of one shape, each with a short line."""
    lines = spark.createDataFrame([(feed, f"2025-06-01.{end}", n, line) for feed, end in (("vista", "txt"), ("frontera", "log"))
                                   for n, line in ((1, "1|1|c|rtx|q|nairr1|g"), (2, "short|line"))],
                                  "feed string, source_file string, line_no int, line string")
    results = {feed: fd.normalize_feed(lines, fd.PROFILES[feed], jobs.AS_OF) for feed in ("vista", "frontera")}
    (stored,) = jobs.stage_feeds(spark, results, scratch)
    folders = lambda df: {os.path.basename(os.path.dirname(f)) for f in df.inputFiles()}
    assert _rows(stored.output.select("resource", "line_no")) == [("TACC Frontera GPU", 1), ("TACC-Vista", 1)]
    assert _rows(stored.rejects) == [("frontera", "2025-06-01.log", 2, fd.SHORT), ("vista", "2025-06-01.txt", 2, fd.SHORT)]
    assert len(folders(stored.records)) == 2
    for df in (stored.output, stored.rejects):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1 and "PartitionFilters: [is" in plan
