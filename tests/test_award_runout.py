"""Dates on which awards run out, against a walk over the jobs' starts and ends."""

import datetime as dt
from collections import defaultdict

import pytest

from allocstar.operators.usage_reports import HOURS_OF_UNIT, WAREHOUSE_CODES, award_runout
from allocstar.plans import jobs

AS_OF = dt.datetime(2025, 7, 1)


def hours_before(runs, moment):
    return sum(rate * (min(end, moment) - start).total_seconds() / 3600 for start, end, rate in runs if start < moment)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dates_equal_a_walk_over_all_jobs(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    awards = {(r["project"], r["resource"]): r for r in jobs.awards_vs_usage(spark, tables_dir).collect() if r["burn_rate"] is not None and r["awarded"] > 0}
    runs = defaultdict(list)
    for j in jobs.job_facts(spark, tables_dir).where("wall_seconds > 0").collect():
        code = WAREHOUSE_CODES.get(j["resource"], j["resource"]).replace("-", " ").upper()
        key = (j["account"] or "Unknown").upper(), code
        if key in awards:
            amount = {"core_hours": j["cores"], "gpu_hours": j["gpus"]}[HOURS_OF_UNIT[awards[key]["unit"]]]
            runs[key].append((j["start"], j["end"], amount or 0))
    got = {(r["project"], r["resource"]): r for r in jobs.award_runout(spark, tables_dir).collect()}
    assert got.keys() == awards.keys()
    for key, award in awards.items():
        row, used = got[key], hours_before(runs[key], AS_OF)
        pace = (used - hours_before(runs[key], AS_OF - dt.timedelta(days=90))) / 90
        assert (row["used"], row["pace"]) == (pytest.approx(used), pytest.approx(pace, abs=1e-6))
        if used >= award["awarded"]:
            assert row["status"] == "exhausted"
            day = dt.datetime.combine(row["runs_out_on"], dt.time())
            assert hours_before(runs[key], day) < award["awarded"] * (1 + 1e-9) and hours_before(runs[key], day + dt.timedelta(days=1)) >= award["awarded"] * (1 - 1e-9)
        elif row["pace"] > 0:
            days = (award["awarded"] - used) / row["pace"]
            expected = (AS_OF + dt.timedelta(days=days)).date() if days < 27000 else None
            assert (row["status"], row["runs_out_on"]) == ("running", expected)
        else:
            assert (row["status"], row["runs_out_on"]) == ("idle", None)


def test_every_status(spark):
    """The awards and jobs are made up."""
    awards = spark.createDataFrame([(p, "R", u, a, 0.0) for p, u, a in [("A", "SUs", 48), ("B", "SUs", 1000), ("C", "GPU Hours", 10), ("D", "SUs", 10**9)]]
                                   + [("E", "R", None, 5, None)], "project string, resource string, unit string, awarded long, burn_rate double")
    at = lambda month, day, hour=0: dt.datetime(2025, month, day, hour)
    rows = [("a", at(6, 1), at(6, 3), 1), ("a", at(6, 2), at(6, 4), 1), ("b", at(6, 30, 12), at(7, 5), 75), ("c", at(1, 1), at(1, 2), 4), ("d", at(6, 1), at(6, 2), 1)]
    facts = spark.createDataFrame([("r", *r, 0, int((r[2] - r[1]).total_seconds())) for r in rows],
                                  "resource string, account string, start timestamp_ntz, end timestamp_ntz, cores long, gpus long, wall_seconds long")
    got = {r["project"]: (r["used"], r["status"], r["runs_out_on"]) for r in award_runout(awards, facts, "2025-07-01").collect()}
    assert got == {"A": (96.0, "exhausted", dt.date(2025, 6, 2)), "B": (900.0, "running", dt.date(2025, 7, 11)), "C": (0.0, "idle", None),
                   "D": (24.0, "running", None)}
