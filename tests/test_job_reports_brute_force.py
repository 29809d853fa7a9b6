"""Job reports against plain-Python versions over the job fact table.

The job facts themselves are checked line by line elsewhere; here they are
collected and every report is recomputed with ordinary loops: usage split at
day and month boundaries, wait-time buckets, GPU hours, mean cores with their
standard error, the identities current at submit time, and CPU hours per PI.
"""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from allocstar.plans import catalog, jobs

UTC = dt.timezone.utc


def _facts(spark, tables_dir):
    return [r.asDict() for r in jobs.job_facts(spark, tables_dir).collect()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def _next_period(p, unit):
    if unit == "day":
        return p + dt.timedelta(days=1)
    return dt.datetime(p.year + (p.month == 12), p.month % 12 + 1, 1)


def usage_by_hand(facts, unit):
    out = defaultdict(lambda: [0, None, None, 0.0])
    for f in facts:
        start, end = f["start"], f["end"]
        if start is None or end is None or end <= start:
            continue
        p = dt.datetime(start.year, start.month, start.day if unit == "day" else 1)
        while p < end:
            nxt = _next_period(p, unit)
            seconds = (min(end, nxt) - max(start, p)).total_seconds()
            key = (f["resource"], p.date() if unit == "day" else p.year * 100000 + p.month)
            acc = out[key]
            acc[0] += 1
            if f["cores"] is not None:
                acc[1] = (acc[1] or 0.0) + f["cores"] * seconds / 3600
            if f["gpus"] is not None:
                acc[2] = (acc[2] or 0.0) + f["gpus"] * seconds / 3600
            acc[3] += seconds / 3600
            p = nxt
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_month_usage(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    expected = usage_by_hand(_facts(spark, tables_dir), "month")
    rows = jobs.job_usage_by_period(spark, tables_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        jobs_n, core, gpu, wall = expected[(r["resource"], r["month_id"])]
        assert r["jobs"] == jobs_n
        assert _close(r["core_hours"], core) and _close(r["gpu_hours"], gpu) and _close(r["wall_hours"], wall)


def test_daily_usage_of_the_nightly_ingest(spark, sf001):
    expected = usage_by_hand(_facts(spark, sf001), "day")
    rows = jobs.nightly_job_ingest(spark, sf001).collect()
    assert len(rows) == len(expected)
    for r in rows:
        jobs_n, core, gpu, _ = expected[(r["resource"], r["day"])]
        assert r["jobs"] == jobs_n and _close(r["core_hours"], core) and _close(r["gpu_hours"], gpu)


WAIT_EDGES = [(1, 0, 60), (2, 60, 600), (3, 600, 3600), (4, 3600, 18000), (5, 18000, 86400), (6, 86400, None)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_wait_buckets_gpu_hours_and_mean_cores(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    facts = _facts(spark, tables_dir)

    buckets = defaultdict(lambda: [0, 0.0])
    for f in facts:
        w = f["wait_seconds"]
        b = next((i for i, lo, hi in WAIT_EDGES if w is not None and w >= lo and (hi is None or w < hi)), 0)
        buckets[(f["resource"], b)][0] += 1
        if f["wall_seconds"] is not None:
            buckets[(f["resource"], b)][1] += f["wall_seconds"] / 3600
    got = {(r["resource"], r["bucket_id"]): (r["jobs"], r["wall_hours"])
           for r in jobs.bucket_jobs(spark, tables_dir).collect()}
    assert set(got) == set(buckets)
    assert all(got[k][0] == v[0] and _close(got[k][1], v[1]) for k, v in buckets.items())

    gpu = defaultdict(lambda: [0.0, 0])
    for f in facts:
        if f["wall_seconds"] is not None and f["wall_seconds"] > 0:
            gpu[(f["resource"], f["gpus"])][0] += f["gpus"] * f["wall_seconds"] / 3600
            gpu[(f["resource"], f["gpus"])][1] += 1
    got = {(r["resource"], r["gpus"]): (r["total_gpu_hours"], r["jobs"])
           for r in jobs.gpu_hours_by_gpu_count(spark, tables_dir).collect()}
    assert set(got) == set(gpu)
    assert all(_close(got[k][0], v[0]) and got[k][1] == v[1] for k, v in gpu.items())

    cores = defaultdict(list)
    for f in facts:
        if f["cores"] is not None:
            cores[(f["resource"], f["queue"])].append(f["cores"])
    got = {(r["resource"], r["queue"]): r for r in jobs.avg_processors_by_queue(spark, tables_dir).collect()}
    assert set(got) == set(cores)
    for k, xs in cores.items():
        r = got[k]
        err = statistics.stdev(xs) / math.sqrt(len(xs)) if len(xs) > 1 else None
        assert r["jobs"] == len(xs) and _close(r["avg_processors"], statistics.fmean(xs)) and _close(r["std_err"], err)


def _instant(text):
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC).replace(tzinfo=None)


def _null_first(v):
    return (v is not None, v or "")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_identities_current_at_submit(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    rows = pq.read_table(os.path.join(tables_dir, "id_maps.parquet")).to_pylist()
    persons = defaultdict(set)
    projects = defaultdict(set)
    for r in rows:
        t = _instant(r["created"])
        if t is None:
            continue
        if r["map_kind"] == "person":
            persons[r["map_key"]].add((t, _null_first(r["first_name"]), _null_first(r["orcid"]),
                                       r["first_name"], r["last_name"], r["orcid"]))
        elif r["map_kind"] == "project":
            projects[r["map_key"]].add((t, _null_first(r["nairr_project"]), r["nairr_project"]))

    def current(entries, at, tie_break):
        # latest time at or before ``at``; on equal times the lowest tie-break values (nulls first)
        before = [e for e in entries if e[0] <= at]
        if not before:
            return None
        latest = max(e[0] for e in before)
        return min((e for e in before if e[0] == latest), key=tie_break)

    expected = {}
    for f in _facts(spark, tables_dir):
        at = f["submit"]
        p = current(persons.get(f["user"], ()), at, lambda e: (e[1], e[2])) if at is not None else None
        a = current(projects.get(f["account"], ()), at, lambda e: e[1]) if at is not None else None
        expected[(f["resource"], f["job_id"], f["submit"])] = (
            p[3] if p else None, p[4] if p else None, p[5] if p else None, a[2] if a else None)
    got = {(r["resource"], r["job_id"], r["submit"]): (r["first_name"], r["last_name"], r["orcid"], r["nairr_project"])
           for r in jobs.resolve_job_identities(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cpu_hours_per_pi(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    pis = defaultdict(list)
    for r in catalog.latest_project_pi(spark, tables_dir).collect():
        name = (r["first_name"] or "") + " " + (r["last_name"] or "")
        pis[r["project"].lower()].append((r["project"], name))
    pi_of = {k: min(v)[1] for k, v in pis.items()}
    expected = defaultdict(lambda: [0.0, 0])
    for f in _facts(spark, tables_dir):
        if f["wall_seconds"] is None or f["wall_seconds"] <= 0:
            continue
        account = None if f["account"] is None else f["account"].lower()
        key = (account, pi_of[account]) if account in pi_of else ("unknown", "Unknown")
        if f["cores"] is not None:
            expected[key][0] += f["cores"] * f["wall_seconds"] / 3600
        expected[key][1] += 1
    got = {(r["project"], r["pi_name"]): (r["total_cpu_hours"], r["jobs"])
           for r in jobs.cpu_hours_by_pi(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    assert all(_close(got[k][0], v[0]) and got[k][1] == v[1] for k, v in expected.items())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_science_levels_of_jobs(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    codes = pq.read_table(os.path.join(tables_dir, "lookup_codes.parquet")).to_pylist()
    fos = {c["code_id"]: c for c in codes if c["kind"] == "fos_type"}
    first = {}
    for q in pq.read_table(os.path.join(tables_dir, "alloc_requests.parquet")).to_pylist():
        if q["process_abbr"] != "NAIRR" or q["request_number"] is None:
            continue
        for fid in q["fos_type_ids"]:
            if fid in fos:
                key = q["request_number"].lower()
                first[key] = min(first.get(key, (fos[fid]["name"], fid)), (fos[fid]["name"], fid))

    def levels(account):
        if account is None or account.lower() not in first:
            return ("Unknown",) * 3
        name, fid = first[account.lower()]
        parent = fos.get(fos[fid]["parent_id"])
        top = fos.get(parent["parent_id"]) if parent else None
        return (name, parent["name"] if parent else "Unknown", top["name"] if top else "Unknown")

    expected = {(f["resource"], f["job_id"], f["submit"]): levels(f["account"]) for f in _facts(spark, tables_dir)}
    got = {(r["resource"], r["job_id"], r["submit"]): (r["field"], r["parent_science"], r["top_science"])
           for r in jobs.attach_science_levels(spark, tables_dir).collect()}
    assert got == expected


def test_top_groups_and_top_series(spark, sf01):
    per_pi = [r.asDict() for r in jobs.cpu_hours_by_pi(spark, sf01).collect()]
    ranked = sorted(per_pi, key=lambda r: (-r["total_cpu_hours"], r["project"]))[:10]
    got = [(r["rank"], r["project"], r["pi_name"]) for r in jobs.top_groups(spark, sf01).orderBy("rank").collect()]
    assert got == [(i + 1, r["project"], r["pi_name"]) for i, r in enumerate(ranked)]

    usage = [r.asDict() for r in jobs.job_usage_by_period(spark, sf01).collect()]
    totals = defaultdict(float)
    for u in usage:
        totals[u["resource"]] += u["core_hours"] or 0.0
    top = set(sorted(totals, key=lambda k: (-totals[k], k))[:5])
    series = defaultdict(float)
    for u in usage:
        series[(u["month_id"], u["resource"] if u["resource"] in top else "Other")] += u["core_hours"] or 0.0
    got = {(r["month_id"], r["series"]): r["core_hours"] for r in jobs.top_series(spark, sf01).collect()}
    assert set(got) == set(series)
    assert all(_close(got[k], v) for k, v in series.items())
