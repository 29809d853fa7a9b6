"""Filtered statistics of jobs and cloud spend over a range of days."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from allocstar.plans import jobs


def totals(rows, realm, columns):
    by_dimension = defaultdict(lambda: [0] * len(columns))
    for r in rows:
        if r["realm"] == realm:
            by_dimension[r["dimension"]] = [a + (r[c] or 0) for a, c in zip(by_dimension[r["dimension"]], columns)]
    return by_dimension


def test_a_range_of_jobs_is_the_sum_of_its_months(spark, sf01):
    """Also the values of the unfiltered report by dimension."""
    whole = {(r["dimension"], r["id"]): r["total_cpu_hours"] for r in jobs.jobs_report(spark, sf01, "2025-01-01", "2025-03-31").collect()}
    months = defaultdict(float)
    for r in jobs.jobs_timeseries(spark, sf01, "month", "2025-01-01", "2025-03-31").collect():
        months[r["dimension"], r["id"]] += r["total_cpu_hours"]
    assert whole == {k: pytest.approx(v) for k, v in months.items()}
    everything = {(r["dimension"], r["id"]): r["total_cpu_hours"] for r in jobs.jobs_report(spark, sf01).collect()}
    by_dimension = {(r["dimension"], r["id"]): r["total_cpu_hours"] for r in jobs.jobs_by_dimension(spark, sf01).collect()}
    assert everything.keys() <= by_dimension.keys()
    assert {k: v for k, v in by_dimension.items() if v} == {k: pytest.approx(v) for k, v in everything.items() if v}
