"""JSON site feeds against a plain-Python version of their rules.

Bodies are decoded with ``json``, each job is edited as a dict (account mapped to
its project, missing users filled from the group, account from the file name),
and the Spark jobs' output is compared job by job as parsed JSON, over whole
table sets.
"""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from allocstar.plans import jobs

AS_OF = dt.datetime(2025, 7, 1)


def _account_map(tables_dir, sheet, fold):
    best = {}
    for r in pq.read_table(os.path.join(tables_dir, "account_sheets.parquet")).to_pylist():
        if r["sheet"] != sheet:
            continue
        key = r["site_account"].lower() if fold else r["site_account"]
        if key not in best or r["row_no"] >= best[key][0]:
            best[key] = (r["row_no"], None if r["project"] is None else r["project"].lower())
    return {k: v for k, (_, v) in best.items() if v is not None}


def _recent(name, pattern, days, as_of=AS_OF):
    m = re.search(pattern, name)
    if not m:
        return False
    try:
        day = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return False
    return (as_of - day).total_seconds() <= days * 86400


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


# feed: (file name pattern, days, sheet, fold sheet keys, charge id length, fixed resource,
#        fill user from group, account from file name)
RULES = {
    "delta": (r"^(\d{4})-(\d{1,2})-(\d{1,2})\.json$", 10000, "ncsa", False, 4, None, False, False),
    "deltaai": (r"^(\d{4})-(\d{1,2})-(\d{1,2})\.json$", 365, "ncsa", False, 4, "NCSA-DeltaAI", False, False),
    "neocortex": (r"(\d{4})-(\d{2})-(\d{2})\.json$", 365, "psc", True, None, "PSC-Neocortex", True, False),
    "aces": (r"(\d{4})-(\d{2})-(\d{2})\.json$", 365, "tamu", False, None, "TAMU-ACES", True, False),
    "dgx": (r"(\d{4})-(\d{2})-(\d{2})\.json$", 365, None, False, None, "NVIDIA-DGX-Cloud", False, True),
    "sdsc": (r"^sacct_json_[a-z_]+_(\d{4})-(\d{2})-(\d{2})\.json\.gz$", 30, "sdsc", True, None, "SDSC-Expanse",
             False, False),
}


def json_feed_by_hand(tables_dir, feed, as_of=AS_OF):
    pattern, days, sheet, fold, charge, resource, fill_user, from_name = RULES[feed]
    projects = _account_map(tables_dir, sheet, fold) if sheet else None
    out = {}
    for r in pq.read_table(os.path.join(tables_dir, "json_logs.parquet")).to_pylist():
        if r["feed"] != feed or not _recent(r["source_file"], pattern, days, as_of):
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("jobs"), list):
            continue
        for position, job in enumerate(doc["jobs"]):
            account = _text(job.get("account"))
            res = resource
            if projects is not None:
                key = account[:charge] if (charge and account is not None) else account
                if key not in projects:
                    continue
                if res is None:
                    res = account[5:]
                job["account"] = projects[key]
            if from_name:
                job["account"] = r["source_file"].split(".")[2]
            if fill_user and job.get("user") is None:
                job["user"] = job.get("group")
            out[(r["file_id"], position)] = (res, r["source_file"], job)
    return out


@pytest.mark.parametrize("feed", sorted(RULES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_json_feed_equals_plain_python(spark, feed, which, request):
    tables_dir = request.getfixturevalue(which)
    as_of = dt.datetime.fromisoformat(jobs.SDSC_AS_OF) if feed == "sdsc" else AS_OF
    expected = json_feed_by_hand(tables_dir, feed, as_of)
    rows = getattr(jobs, f"feed_{feed}")(spark, tables_dir).collect()
    got = {(r["file_id"], r["position"]): (r["resource"], r["source_file"], json.loads(r["job"])) for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def test_sdsc_window_at_an_earlier_run(spark, sf01):
    """The 30-day sdsc window holds decodable files when the run date follows deliveries."""
    from allocstar.sources.tables import Tables
    tables_dir = os.path.join(os.path.dirname(sf01), "sf0.1")
    as_of = dt.datetime(2025, 4, 1)
    expected = json_feed_by_hand(tables_dir, "sdsc", as_of)
    rows = jobs.run_feed(Tables(spark, tables_dir), "sdsc", as_of=as_of.strftime("%Y-%m-%d %H:%M:%S")).output.collect()
    got = {(r["file_id"], r["position"]): (r["resource"], r["source_file"], json.loads(r["job"])) for r in rows}
    assert expected and got == expected
