"""Jobs on common nodes against a comparison of all jobs with each other."""

import datetime as dt
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from allocstar.operators.nodes import double_booked_nodes, held_nodes, node_names
from allocstar.plans import jobs


def names_by_hand(text):
    if text in (None, "", "None assigned"):
        return set()
    names = set()
    for item in re.split(r",(?![^\[]*\])", text):
        found = [""]
        for part in re.findall(r"\[[^\]]*\]|[^\[]+", item):
            ends = [part]
            if part.startswith("["):
                ends = []
                for span in part[1:-1].split(","):
                    low, dash, high = span.partition("-")
                    ends += [str(n).zfill(len(low)) for n in range(int(low), int(high) + 1)] if dash else [span]
            found = [f + e for f in found for e in ends]
        names |= {f for f in found if f}
    return names


def pairs_by_hand(rows):
    rows = sorted((r for r in rows if r["start"] and r["end"] and r["end"] > r["start"]),
                  key=lambda r: (r["start"], r["job_id"], r["submit"] or dt.datetime.min))
    for r, names in zip(rows, [names_by_hand(r["node_list"]) for r in rows]):
        r["names"] = names
    return sorted((a["resource"], a["job_id"], a["submit"], b["job_id"], b["submit"], len(a["names"] & b["names"]),
                   int((min(a["end"], b["end"]) - b["start"]).total_seconds()))
                  for a, b in combinations(rows, 2) if a["resource"] == b["resource"] and a["end"] > b["start"] and a["names"] & b["names"])


def test_node_names(spark):
    lists = ["c1-[08-10,12],d2", "n[1-2]r[07,9]", "a,a,b", "", None, "None assigned", "x[098-101]", "c1-[3]", "node 7,node 8"]
    df = spark.createDataFrame([(x,) for x in lists], "nodes string")
    got = [r[0] for r in df.select(node_names(df["nodes"])).collect()]
    assert got[0] == ["c1-08", "c1-09", "c1-10", "c1-12", "d2"]
    assert [set(g) for g in got] == [names_by_hand(x) for x in lists]
    assert all(len(set(g)) == len(g) for g in got)


def test_pairs_of_made_up_jobs(spark):
    rng, day = random.Random(4), dt.datetime(2024, 3, 1)
    rows = []
    for i in range(260):
        start = day + dt.timedelta(hours=rng.choice([0, 6, rng.randrange(90)]))
        end = start + dt.timedelta(hours=rng.choice([-1, 0, 1, 6, 30]), seconds=rng.choice([0, 59]))
        rows.append((f"r{i % 2}", str(i // 4), day + dt.timedelta(seconds=i), start, end, rng.choice(["n[1-3]", "n2,n2", "n03", "n[3-5],m1", None, "None assigned"])))
    schema = "resource string, job_id string, submit timestamp_ntz, start timestamp_ntz, end timestamp_ntz, node_list string"
    got = sorted(map(tuple, double_booked_nodes(spark.createDataFrame(rows, schema)).collect()))
    assert len(got) > 100
    assert got == pairs_by_hand([dict(zip(("resource", "job_id", "submit", "start", "end", "node_list"), r)) for r in rows])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_pairs_of_logged_jobs(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    facts = [r.asDict() for r in jobs.stored_facts(spark, tables_dir).collect()]
    assert sorted(map(tuple, jobs.double_booked_nodes(spark, tables_dir).collect())) == pairs_by_hand(facts)


def test_neighbouring_nodes_share_a_row(spark):
    day = dt.datetime(2024, 3, 1)
    lists = {"c1-[001-199]": 4, "c1-[049-050]": 2, "a1,a2,7,07": 4, None: 0}
    rows = [("r", str(i), day, day, day + dt.timedelta(hours=1), text) for i, text in enumerate(lists)]
    held = held_nodes(spark.createDataFrame(rows, "resource string, job_id string, submit timestamp_ntz, start timestamp_ntz, end timestamp_ntz, node_list string"))
    got = {r["job_id"]: (r["n"], r["nodes"]) for r in held.groupBy("job.job_id").agg(F.count("*").alias("n"), F.sum(F.bit_count("nodes")).alias("nodes")).collect()}
    assert got == {"0": (4, 199), "1": (2, 2), "2": (4, 4)}
