"""What became of delivered records, on small made-up logs and on whole table sets."""

import json

from pyspark.sql import functions as F

from allocstar.operators import feeds as fd
from allocstar.operators import jobs as jb
from allocstar.plans import jobs
from allocstar.sources.tables import Tables
from tests.test_feed_rules import AS_OF, canonical, lines_df


def ledger(feed, rows, account_map=None):
    traced = fd.normalize_feed(rows, fd.PROFILES[feed], AS_OF, account_map, trace=True)
    found = jb.ingest_ledger(jb.record_outcomes(traced.records)).collect()
    assert {r.feed for r in found} <= {feed}
    return {(r.source_file, r.outcome): r.records for r in found}


def test_lines_are_skipped_short_foreign_repeated_or_loaded(spark):
    job = "|".join(canonical())
    rows = [("2023-01-01.txt", 1, job), ("2023-01-01.txt", 2, ""),
            ("2025-06-01.txt", 1, job), ("2025-06-01.txt", 2, "|".join(canonical(jobid="2", jobidraw="2"))),
            ("2025-06-02.txt", 1, job), ("2025-06-02.txt", 2, job), ("2025-06-02.txt", 3, ""),
            ("2025-06-02.txt", 4, "1|2|3"), ("2025-06-02.txt", 5, "|".join(canonical(account="other")))]
    assert ledger("vista", lines_df(spark, "vista", rows)) == {
        ("2023-01-01.txt", "file skipped"): 2, ("2025-06-01.txt", "repeat"): 1, ("2025-06-01.txt", "loaded"): 1,
        ("2025-06-02.txt", "repeat"): 1, ("2025-06-02.txt", "loaded"): 1, ("2025-06-02.txt", "too short"): 2,
        ("2025-06-02.txt", "other account"): 1}


def test_headers_and_unknown_queues_are_named(spark):
    header = "JobID|Account|Partition|User|Submit|Start|End|State|NNodes|ReqCPUS|Timelimit|NodeList|JobName"
    job = "{}|{}|{}|u|2025-06-01T00:00:00|None|None|DONE|1|1|1|n|j".format
    rows = [("2025-06-01.txt", 1, header), ("2025-06-01.txt", 2, job(1, "nairr1", "normal")), ("2025-06-01.txt", 3, ""),
            ("2025-06-01.txt", 4, job(2, "nairr1", "no such queue")), ("2025-06-01.txt", 5, job(3, "other", "normal")),
            ("2025-06-02.txt", 2, job(4, "nairr1", "normal"))]
    assert ledger("lonestar6", lines_df(spark, "lonestar6", rows)) == {
        ("2025-06-01.txt", "header"): 1, ("2025-06-01.txt", "loaded"): 1, ("2025-06-01.txt", "too short"): 1,
        ("2025-06-01.txt", "other queue"): 1, ("2025-06-01.txt", "other account"): 1, ("2025-06-02.txt", "other account"): 1}


def test_a_document_left_out_is_one_record(spark):
    jobs_of = lambda *accounts: json.dumps({"jobs": [{"job_id": i, "account": a} for i, a in enumerate(accounts)]})
    rows = spark.createDataFrame(
        [(1, "aces", "a-2025-06-01.json", jobs_of("p", "p", "q")), (2, "aces", "a-2025-06-02.json", "{"),
         (3, "aces", "a-2025-06-03.json", '{"jobs": 1}'), (4, "aces", "a-2023-06-01.json", jobs_of("p", "p")),
         (5, "aces", "a-2025-06-04.json", jobs_of())], "file_id long, feed string, source_file string, body string")
    accounts = spark.createDataFrame([("tamu", "p", "nairr1")], "sheet string, site_account string, project string")
    assert ledger("aces", rows, accounts) == {
        ("a-2025-06-01.json", "loaded"): 2, ("a-2025-06-01.json", "other account"): 1, ("a-2025-06-02.json", "unreadable"): 1,
        ("a-2025-06-03.json", "unreadable"): 1, ("a-2023-06-01.json", "file skipped"): 1}


def test_every_line_has_one_outcome_and_every_job_fact_is_loaded_once(spark, odd):
    found = jobs.ingest_ledger(spark, odd)
    lines = Tables(spark, odd).log_lines
    records = {r.feed: r.records for r in found.groupBy("feed").agg(F.sum("records").alias("records")).collect()}
    delivered = {r.feed: r["count"] for r in lines.groupBy("feed").count().collect()}
    assert delivered == {feed: records[feed] for feed in delivered}
    assert found.where("outcome = 'loaded'").agg(F.sum("records")).first()[0] == jobs.job_facts(spark, odd).count()
    assert found.groupBy("feed", "source_file", "outcome").count().where("count > 1").isEmpty()
