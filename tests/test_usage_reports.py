"""Usage reports against plain Python on hand-made jobs and on a whole table set."""

import datetime as dt
from collections import defaultdict

from allocstar.operators import usage_reports as reports
from allocstar.plans import jobs

AT = dt.datetime
SCHEMA = ("resource string, account string, user string, submit timestamp_ntz, start timestamp_ntz, end timestamp_ntz, "
          "cores long, gpus long, wall_seconds long")


def _job(account, start, end, cores=1, gpus=None, resource="r", user="u", submit=None):
    return (resource, account, user, submit or start, start, end, cores, gpus, int((end - start).total_seconds()) if start and end else None)


def test_hours_split_at_month_ends_and_accounts_fold(spark):
    facts = spark.createDataFrame([_job("nairr1", AT(2024, 1, 31, 23), AT(2024, 2, 1, 2), 2, 1), _job("NAIRR1", AT(2024, 2, 1), AT(2024, 2, 1, 1), None)], SCHEMA)
    got = {tuple(r) for r in reports.usage_by_project_month(facts).collect()}
    assert got == {("NAIRR1", 202400001, 1, 2.0, 1.0), ("NAIRR1", 202400002, 2, 4.0, 2.0)}


def test_peaks_count_jobs_that_meet_but_not_ones_that_touch(spark):
    facts = spark.createDataFrame([
        _job("a", AT(2024, 1, 30), AT(2024, 2, 3), 4, 1), _job("a", AT(2024, 2, 1), AT(2024, 2, 2), 10),
        _job("a", AT(2024, 2, 2), AT(2024, 2, 4), 10, 8), _job("a", AT(2024, 2, 2, 5), AT(2024, 2, 2, 5), 99)], SCHEMA)
    got = {r["month_id"]: tuple(r)[2:] for r in reports.resource_peak_load(facts).collect()}
    assert got == {202400001: (1, 4, 1, AT(2024, 1, 30)), 202400002: (2, 14, 9, AT(2024, 2, 1))}


def test_peaks_match_plain_python_on_whole_tables(spark, sf001):
    facts = jobs.job_facts(spark, sf001)
    runs = [r for r in facts.collect() if r["start"] and r["end"] and r["end"] > r["start"]]
    changes = defaultdict(lambda: defaultdict(int))
    for r in runs:
        month = r["start"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while month < r["end"]:
            after = (month + dt.timedelta(days=32)).replace(day=1)
            key = (r["resource"], month.year * 100000 + month.month)
            changes[key][max(month, r["start"])] += r["cores"] or 0
            if r["end"] < after:
                changes[key][r["end"]] -= r["cores"] or 0
            month = after
    want = {}
    for key, moments in changes.items():
        running, best = 0, None
        for at in sorted(moments):
            running += moments[at]
            if best is None or running > best[0]:
                best = (running, at)
        want[key] = best
    got = {(r["resource"], r["month_id"]): (r["peak_cores"], r["peak_cores_at"]) for r in reports.resource_peak_load(facts).collect()}
    assert got == want and got


def test_missing_mappings(spark):
    day = lambda d: AT(2024, 1, d)
    facts = spark.createDataFrame([
        _job("p", day(5), day(6), 2, user="known"), _job("late", day(5), day(6), 2, user="known"),
        _job("p", day(3), day(4), 1, user="nobody"), _job(None, day(5), day(6), 1, user=None)], SCHEMA)
    utc = lambda d: AT(2024, 1, d, tzinfo=dt.timezone.utc)
    people = spark.createDataFrame([("known", utc(1))], "username string, username_create_time timestamp")
    projects = spark.createDataFrame([("p", utc(2)), ("late", utc(9)), ("late", None)], "account string, account_create_time timestamp")
    got = {tuple(r)[1:] for r in reports.unidentified_usage(facts, people, projects).collect()}
    assert got == {("person", "nobody", 1, 24.0, day(3), False), ("person", None, 1, 24.0, day(5), False),
                   ("project", "late", 1, 48.0, day(5), True), ("project", None, 1, 24.0, day(5), False)}


def test_gaps_between_deliveries(spark):
    names = ["2024-1-5.log", "x-20240108.txt", "2024-01-08.log", "README", "20xx-01-01.txt", "2024-02-30.log", "2024-01-20_2024-01-21.log",
             "120240111.txt", "2024-01-09.log", "2024-01-12.json.gz"]
    files = spark.createDataFrame([("a", n) for n in names] + [("b", "2024-01-01.log")], "feed string, source_file string")
    got = {tuple(r) for r in reports.feed_delivery_gaps(files).collect()}
    assert got == {("a", dt.date(2024, 1, 6), dt.date(2024, 1, 7), 2), ("a", dt.date(2024, 1, 10), dt.date(2024, 1, 11), 2)}
