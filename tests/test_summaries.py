"""Counts and percentiles from daily summaries against exact ones."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from allocstar.operators import summaries as sm
from allocstar.plans import allocations, jobs


def allowed(values, p):
    """The lowest and highest value that may pass for a percentile: one percent of the ranks to either side."""
    values, n = sorted(values), len(values)
    rank, slack = math.ceil(round(p * n, 9)), math.ceil(n / 100)
    return values[max(rank - slack, 1) - 1], values[min(rank + slack, n) - 1]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_active_counts_of_every_month_range(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    facts = allocations.aggregate_by_day(spark, tables_dir).select("day_id", *sm.ACTIVE_MEMBERS.values()).collect()
    month = lambda day_id: (dt.date(day_id // 100000, 1, 1) + dt.timedelta(days=day_id % 100000 - 1)).replace(day=1)
    by_month = defaultdict(list)
    for r in facts:
        by_month[month(r["day_id"])].append(r)
    months = [min(by_month)]
    while months[-1] < max(by_month):
        months.append((months[-1] + dt.timedelta(days=32)).replace(day=1))
    number = lambda m: m.year * 100000 + m.month
    got = {r[:2]: r[2:] for r in map(tuple, allocations.active_counts_any_range(spark, tables_dir).collect())}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        for last in months[i:]:
            rows = [r for m in months if first <= m <= last for r in by_month.get(m, [])]
            for found, key in zip(got[number(first), number(last)], sm.ACTIVE_MEMBERS.values()):
                exact = len({r[key] for r in rows})
                assert abs(found - exact) <= 0.05 * exact


def test_many_members_and_any_range_of_days(spark):
    facts = spark.range(400_000).select((F.lit(202400001) + F.col("id") % 40).cast("int").alias("day_id"), (F.col("id") % 90_007).alias("pi_person_id"),
                                        (F.col("id") % 31).alias("request_master_id"), F.lit(5).alias("resource_id"))
    activity = sm.daily_activity(facts)
    (row,) = sm.active_counts(activity, "2024-01-03", "2024-01-20").collect()
    exact = facts.where("day_id between 202400003 and 202400020").agg(F.countDistinct("pi_person_id")).first()[0]
    assert abs(row["active_pi_count"] - exact) < 0.03 * exact
    assert tuple(row)[1:] == (31.0, 1.0)
    assert tuple(sm.active_counts(activity, "2030-01-01", "2030-01-31").first()) == (0.0, 0.0, 0.0)
    assert sm.active_counts_by_month_range(sm.daily_activity(facts.limit(0))).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_waiting_and_running_times_of_every_queue(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    groups = defaultdict(list)
    for r in jobs.job_facts(spark, tables_dir).where("wait_seconds >= 0").collect():
        groups[r["resource"], r["queue"], r["submit"].year * 100000 + r["submit"].month].append(r)
    got = jobs.queue_wait_times(spark, tables_dir).collect()
    assert len(got) == len(groups)
    for row in got:
        members = groups[row["resource"], row["queue"], row["month_id"]]
        assert row["jobs"] == len(members)
        for name, column in sm.JOB_TIMES.items():
            times = [r[column] for r in members if r[column] is not None and r[column] >= 0]
            for q, p in sm.QUANTILES.items():
                found = row[f"{name}_{q}"]
                assert found is None if not times else allowed(times, p)[0] <= found <= allowed(times, p)[1]


def test_percentiles_of_many_jobs_over_a_range_of_days(spark):
    at = F.timestamp_add("HOUR", (F.col("id") % 960).cast("int"), F.lit("2024-01-01").cast("timestamp_ntz"))
    facts = spark.range(300_000).select(F.lit("r").alias("resource"), F.lit(None).cast("string").alias("queue"), at.alias("submit"),
                                        (F.col("id") * 7919 % 100_003 - 3).alias("wait_seconds"), F.lit(None).cast("bigint").alias("wall_seconds"))
    (row,) = sm.job_time_percentiles(sm.daily_job_times(facts), "resource", "queue", first_day="2024-01-02", last_day="2024-01-31").collect()
    waits = [r[0] for r in facts.where("wait_seconds >= 0 and submit >= '2024-01-02' and submit < '2024-02-01'").select("wait_seconds").collect()]
    assert row["jobs"] == len(waits)
    for q, p in sm.QUANTILES.items():
        assert allowed(waits, p)[0] <= row[f"wait_{q}"] <= allowed(waits, p)[1]
        assert row[f"run_{q}"] is None
