"""Delimited site feeds against a line-by-line Python version of their rules.

The Python version reads the raw rows with pyarrow and tokenises each line with
the standard ``csv`` module (``|`` delimiter, ``"`` quoting), so it shares no
code with the Spark jobs. Both run over whole table sets, dirty rows included.
"""

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from allocstar.plans import jobs

AS_OF = dt.datetime(2025, 7, 1)


def _lines(tables_dir, feed):
    rows = pq.read_table(os.path.join(tables_dir, "log_lines.parquet")).to_pylist()
    return [r for r in rows if r["feed"] == feed]


def _tokens(line):
    return next(csv.reader([line], delimiter="|"))


def _recent(name, pattern, days, keep_undated):
    m = re.search(pattern, name)
    if not m:
        return keep_undated
    try:
        day = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return keep_undated
    return (AS_OF - day).total_seconds() <= days * 86400


def _account_map(tables_dir, sheet):
    best = {}
    for r in pq.read_table(os.path.join(tables_dir, "account_sheets.parquet")).to_pylist():
        if r["sheet"] != sheet:
            continue
        key = r["site_account"].lower()
        if key not in best or r["row_no"] >= best[key][0]:
            best[key] = (r["row_no"], None if r["project"] is None else r["project"].lower())
    return {k: v for k, (_, v) in best.items() if v is not None}


def bridges2_by_hand(tables_dir):
    projects = _account_map(tables_dir, "psc")
    out = {}
    for r in _lines(tables_dir, "bridges2"):
        if not _recent(r["source_file"], r"^(\d{4})-(\d{1,2})-(\d{1,2})\.jobs$", 365, True):
            continue
        f = _tokens(r["line"])
        if len(f) < 5 or f[4] not in projects:
            continue
        if len(f) > 24:
            f = f[:23] + ["!".join(f[23:])]
        f.insert(4, "N/A")
        f.insert(21, "")
        f[5] = projects[f[5]]
        queue = f[3]
        resource = next((res for prefix, res in (("RM", "PSC-Bridges-2-Regular-Memory"),
                                                 ("EM", "PSC-Bridges-2-Extreme-Memory"),
                                                 ("GPU", "PSC-Bridges-2-GPU")) if queue.startswith(prefix)), None)
        if resource:
            out[(r["source_file"], r["line_no"])] = (resource, tuple(f[:26]))
    return out


def anvil_by_hand(tables_dir):
    out = {}
    for r in _lines(tables_dir, "anvil"):
        if not _recent(r["source_file"], r"^(\d{4})(\d{2})(\d{2})$", 600, True):
            continue
        f = _tokens(r["line"])
        if len(f) < 6 or not f[5].startswith("ai"):
            continue
        if len(f) > 26:
            f = f[:25] + ["!".join(f[25:])]
        resource = "Purdue-Anvil-GPU" if f[3].lower().startswith("gpu") else "Purdue-Anvil-CPU"
        f[5] = "NAIRR" + f[5][2:8]
        out[(r["source_file"], r["line_no"])] = (resource, tuple(f))
    return out


def vista_by_hand(tables_dir):
    out = {}
    for r in _lines(tables_dir, "vista"):
        if not _recent(r["source_file"], r"^(\d{4})-(\d{1,2})-(\d{1,2})\.txt$", 365, False):
            continue
        f = r["line"].split("|")
        if len(f) >= 6 and f[5].startswith("nairr"):
            out[(r["source_file"], r["line_no"])] = ("TACC-Vista", r["line"])
    return out


def frontera_by_hand(tables_dir):
    out = {}
    for r in _lines(tables_dir, "frontera"):
        if not _recent(r["source_file"], r"^(\d{4})-(\d{1,2})-(\d{1,2})\.log$", 365, True):
            continue
        f = r["line"].split("|")
        if len(f) >= 6 and f[5].startswith("nairr"):
            resource = "TACC Frontera GPU" if f[3] in ("rtx", "rtx-dev") else "TACC Frontera"
            out[(r["source_file"], r["line_no"])] = (resource, r["line"])
    return out


# Lonestar6 queues: resource, cores per node, GPUs per job.
LONESTAR6_QUEUES = {
    "development": ("TACC-Lonestar6", 128, 0), "normal": ("TACC-Lonestar6", 128, 0),
    "large": ("TACC-Lonestar6", 128, 0), "vm-small": ("TACC-Lonestar6", 16, 0),
    "gpu-a100": ("TACC-Lonestar6-GPU", 128, 3), "gpu-a100-dev": ("TACC-Lonestar6-GPU", 128, 3),
    "gpu-a100-small": ("TACC-Lonestar6-GPU", 32, 1), "gpu-h100": ("TACC-Lonestar6-GPU", 96, 2),
}


def _wall_clock(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def lonestar6_by_hand(tables_dir):
    lines = [r for r in _lines(tables_dir, "lonestar6")
             if _recent(r["source_file"], r"^(\d{4})-(\d{1,2})-(\d{1,2})\.txt$", 365, True)]
    headers = {r["source_file"]: _tokens(r["line"]) for r in lines if r["line_no"] == 1}
    out = {}
    for r in lines:
        if r["line_no"] == 1 or r["line"] == "" or r["source_file"] not in headers:
            continue
        header, f = headers[r["source_file"]], _tokens(r["line"])
        if len(f) < len(header):
            continue

        def named(name):
            return f[header.index(name)] if name in header else None

        account = named("Account")
        if account is None or not account.startswith("nairr"):
            continue
        resource, cores, gpus = LONESTAR6_QUEUES[named("Partition")]
        start_text, end_text = named("Start"), named("End")
        start, end = _wall_clock(start_text), _wall_clock(end_text)
        secs = int((end - start).total_seconds()) if start and end else None
        elapsed = "" if start_text == "None" or secs is None else f"{secs // 60}:{secs % 60}"
        nodes = named("NNodes")
        ncpus = str(int(nodes) * cores) if nodes is not None and re.fullmatch(r"[+-]?\d+", nodes.strip()) else ""
        gres = f"gres/gpu={gpus}" if gpus else ""
        values = [named("JobID"), named("JobID"), "N/A", named("Partition"), "N/A", account, "N/A", "0",
                  named("User"), "0", named("Submit"), start_text, start_text, end_text, elapsed, "0",
                  named("State"), nodes, ncpus, named("ReqCPUS"), "0", gres, gres, named("Timelimit"),
                  named("NodeList"), named("JobName")]
        out[(r["source_file"], r["line_no"])] = (resource, tuple("" if v is None else v for v in values))
    return out


CASES = {
    "lonestar6": (lonestar6_by_hand, jobs.feed_lonestar6, "fields"),
    "bridges2": (bridges2_by_hand, jobs.feed_bridges2, "fields"),
    "anvil": (anvil_by_hand, jobs.feed_anvil, "fields"),
    "vista": (vista_by_hand, jobs.feed_vista, "line"),
    "frontera": (frontera_by_hand, jobs.feed_frontera, "line"),
}


@pytest.mark.parametrize("feed", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feed_equals_line_by_line_rules(spark, feed, which, request):
    tables_dir = request.getfixturevalue(which)
    by_hand, job, value = CASES[feed]
    expected = by_hand(tables_dir)
    rows = job(spark, tables_dir).collect()
    got = {(r["source_file"], r["line_no"]): (r["resource"], tuple(r[value]) if value == "fields" else r[value])
           for r in rows}
    assert len(rows) == len(got)
    assert expected and got == expected
