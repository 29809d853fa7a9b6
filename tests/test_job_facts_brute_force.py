"""Job facts against a plain-Python typing and de-duplication of the normalised feeds.

The feeds' rows are collected and typed here with ``json``, ``re`` and
``datetime`` (wall-clock times, GPU counts from TRES text, node counts from host
lists), then the newest copy of each (resource, job id, submit) is kept by file
date, then line or position. The Spark job must give the same table.
"""

import datetime as dt
import json
import re

import pytest

from allocstar.plans import jobs
from allocstar.sources.tables import Tables

WALL = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")
PAYLOAD = ["start", "end", "account", "user", "queue", "state", "nodes", "cores", "gpus"]


def _wall(text):
    if text is None or not WALL.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def _gpus(alloc, req):
    for tres in (alloc, req):
        m = re.search(r"gres/gpu=(\d+)", tres or "")
        if m:
            return int(m.group(1))
    return 0


def _host_count(nodes):
    if nodes is None:
        return None
    total = 0
    for item in re.split(r",(?![^\[]*\])", nodes):
        if item == "":
            continue
        size = 1
        for group in re.findall(r"\[([^\]]*)\]", item):
            n = 0
            for part in group.split(","):
                if "-" in part:
                    lo, hi = part.split("-")[:2]
                    n += int(hi) - int(lo) + 1
                else:
                    n += 1
            size *= n
        total += size
    return total


def _epoch(seconds):
    return None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(seconds))


def _typed(row):
    d = row.asDict()
    if "job" in d:
        job = json.loads(d["job"])
        times = job.get("time") or {}
        alloc = (job.get("tres") or {}).get("allocated") or []
        cpu = [x.get("count") for x in alloc if x.get("type") == "cpu"]
        gpu = [x.get("count") for x in alloc if x.get("type") == "gres" and x.get("name") == "gpu"]
        state = (job.get("state") or {}).get("current")
        account = job.get("account")
        rec = {"job_id": None if job.get("job_id") is None else str(job["job_id"]),
               "submit": _epoch(times.get("submission")), "start": _epoch(times.get("start")),
               "end": _epoch(times.get("end")), "account": None if account is None else str(account).lower(),
               "user": job.get("user"), "queue": job.get("partition"),
               "state": None if state is None else ",".join(state), "nodes": _host_count(job.get("nodes")),
               "cores": cpu[0] if cpu else None, "gpus": gpu[0] if gpu and gpu[0] is not None else 0}
        seq = d["position"]
    else:
        fields = d["fields"] if "fields" in d else d["line"].split("|")
        f = lambda i: fields[i] if i < len(fields) else None
        rec = {"job_id": f(1), "submit": _wall(f(10)), "start": _wall(f(12)), "end": _wall(f(13)),
               "account": None if f(5) is None else f(5).lower(), "user": f(8), "queue": f(3), "state": f(16),
               "nodes": _int(f(17)), "cores": _int(f(18)), "gpus": _gpus(f(22), f(21))}
        seq = d["line_no"]
    rec["resource"] = d["resource"]
    rank = (d["file_date"] is not None, d["file_date"] or dt.date.min, seq, d["source_file"])
    return rec, rank


def job_facts_by_hand(spark, tables_dir):
    best = {}
    for result in jobs.all_feeds(Tables(spark, tables_dir)).values():
        for row in result.output.collect():
            rec, rank = _typed(row)
            key = (rec["resource"], rec["job_id"], rec["submit"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, rec)
    out = {}
    for key, (_, rec) in best.items():
        start, end, submit = rec["start"], rec["end"], rec["submit"]
        wall = int((end - start).total_seconds()) if start and end else None
        wait = int((start - submit).total_seconds()) if start and submit else None
        out[key] = tuple(rec[c] for c in PAYLOAD) + (wall, wait)
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_facts_equal_plain_python(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    expected = job_facts_by_hand(spark, tables_dir)
    rows = jobs.job_facts(spark, tables_dir).collect()
    got = {(r["resource"], r["job_id"], r["submit"]): tuple(r[c] for c in PAYLOAD + ["wall_seconds", "wait_seconds"])
           for r in rows}
    assert len(rows) == len(got)
    assert expected and got == expected
