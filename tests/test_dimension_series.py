"""Job statistics over time and awards against usage, compared with plain Python."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from allocstar.operators import jobs as job_operators
from allocstar.operators.usage_reports import awards_vs_usage
from allocstar.plans import jobs


def _months(start, end):
    month = start.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while month < end:
        after = (month + dt.timedelta(days=32)).replace(day=1)
        yield month.year * 100000 + month.month, (min(end, after) - max(start, month)).total_seconds()
        month = after


def test_every_job_dimension_adds_up_to_the_same_months(spark, sf001):
    series = jobs.jobs_timeseries(spark, sf001).collect()
    want, by_queue = defaultdict(lambda: [0, 0.0, 0.0]), defaultdict(list)
    for r in jobs.job_facts(spark, sf001).collect():
        if r["start"] and r["end"] and r["end"] > r["start"]:
            for month, seconds in _months(r["start"], r["end"]):
                want[month][0] += 1
                want[month][1] += (r["gpus"] or 0) * seconds / 3600
                want[month][2] += (r["cores"] or 0) * seconds / 3600
                by_queue[r["queue"] or "Unknown", month].append(r["cores"])
    got = defaultdict(lambda: [0, 0.0, 0.0])
    for r in series:
        for i, column in enumerate(("jobs", "total_gpu_hours", "total_cpu_hours")):
            got[r["dimension"], r["month_id"]][i] += r[column]
    dimensions = {d for d, _ in got}
    assert len(dimensions) == 17 and want
    for dimension in dimensions:
        assert {m for d, m in got if d == dimension} == set(want)
        for month, totals in want.items():
            assert got[dimension, month] == pytest.approx(totals)
    queues = {(r["id"], r["month_id"]): r for r in series if r["dimension"] == "queue"}
    assert set(queues) == set(by_queue)
    for key, cores in by_queue.items():
        known = [c for c in cores if c is not None]
        assert queues[key]["avg_processors"] == (pytest.approx(sum(known) / len(known)) if known else None)
        assert (queues[key]["std_err"] is None) == (len(known) < 2)


def test_awards_meet_usage_by_project_and_resource(spark):
    actions = spark.createDataFrame([(1, 10, 60), (1, 10, 40), (1, 11, 0), (2, 10, 5), (1, 10, None), (1, 12, 7)],
                                    "request_master_id long, resource_id long, awarded long")
    projects = spark.createDataFrame([(1, "NAIRR1")], "id long, request_number string")
    codes = spark.createDataFrame([(10, "NCSA-Delta-GPU"), (11, "X"), (12, None)], "id long, code string")
    units = spark.createDataFrame([("NCSA-Delta-GPU", "GPU Hours"), ("NCSA-Delta-GPU", "SUs"), ("X", "SUs")], "code string, unit string")
    facts = spark.createDataFrame([("nairr1", "delta-gpu", 4, 2, 36000), ("nairr1", "x", None, None, 3600), (None, "y-z", 1, 0, 3600),
                                   ("nairr1", "x", 8, 8, 0)], "account string, resource string, cores long, gpus long, wall_seconds long")
    got = {tuple(r) for r in awards_vs_usage(actions, projects, codes, units, facts).collect()}
    assert got == {
        ("NAIRR1", "NCSA DELTA GPU", "GPU Hours", 100, 40.0, 20.0, 0.2), ("NAIRR1", "X", "SUs", 0, 0.0, 0.0, None),
        ("UNKNOWN", "NCSA DELTA GPU", "GPU Hours", 5, 0.0, 0.0, 0.0), ("NAIRR1", "UNKNOWN", None, 7, 0.0, 0.0, None),
        ("UNKNOWN", "Y Z", None, None, 1.0, 0.0, None)}


def test_statistics_sort_no_jobs_and_join_members_of_several_names(spark):
    rows = spark.createDataFrame([("pi", "1", "B", 4, 1), ("pi", "1", "A", 8, None), ("pi", "1", "B", 9, 0), ("pi", "1", "C", None, 2), ("pi", "2", None, None, 1)],
                                 "dimension string, id string, name string, cores long, gpus long")
    out = job_operators._job_statistics(rows.select("cores", "gpus", F.struct("dimension", "id", "name").alias("m")), [], F.lit(3600))
    got = {r["id"]: r for r in out.collect()}
    assert (got["1"]["name"], got["1"]["jobs"], got["1"]["total_cpu_hours"], got["1"]["total_gpu_hours"]) == ("A", 4, 21.0, 3.0)
    assert got["1"]["avg_processors"] == pytest.approx(7.0)
    assert got["1"]["std_err"] == pytest.approx(statistics.stdev([4, 8, 9]) / 3 ** 0.5)
    assert (got["2"]["name"], got["2"]["jobs"], got["2"]["avg_processors"], got["2"]["std_err"]) == ("2", 1, None, None)
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in [line for line in plan.splitlines() if "Aggregate" in line][-1]
