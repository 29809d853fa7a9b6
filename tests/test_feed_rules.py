"""Feed normalisation on small made-up log lines and job documents."""

import json

import pytest
from pyspark.sql import functions as F

from allocstar.operators.feeds import select_files
from allocstar.operators import feeds as fd
from allocstar.operators import jobs as jb

AS_OF = "2025-07-01 00:00:00"


def canonical(**over):
    fields = ["1", "1", "c", "normal", "q", "nairr1", "g", "0", "u", "0", "2025-06-01T00:00:00",
              "2025-06-01T00:00:00", "2025-06-01T01:00:00", "2025-06-01T02:00:00", "1:00:00", "0:0", "COMPLETED",
              "2", "8", "8", "0", "", "", "1:00:00", "n1", "job"]
    for k, v in over.items():
        fields[fd.CANONICAL_FIELDS.index(k)] = v
    return fields


def lines_df(spark, feed, rows):
    return spark.createDataFrame([(i + 1, feed, f, n, line) for i, (f, n, line) in enumerate(rows)],
                                 "line_id long, feed string, source_file string, line_no int, line string")


def test_vista_keeps_programme_lines_and_rejects_short_ones(spark):
    rows = [("2025-06-30.txt", 1, "|".join(canonical())),
            ("2025-06-30.txt", 2, "|".join(canonical(account="other"))),
            ("2025-06-30.txt", 3, "1|2|3"),
            ("2023-01-01.txt", 1, "|".join(canonical())),
            ("README", 1, "|".join(canonical()))]
    res = fd.normalize_feed(lines_df(spark, "vista", rows), fd.PROFILES["vista"], AS_OF)
    out = res.output.collect()
    assert [(r.source_file, r.line_no, r.resource) for r in out] == [("2025-06-30.txt", 1, "TACC-Vista")]
    assert [(r.source_file, r.line_no) for r in res.rejects.collect()] == [("2025-06-30.txt", 3)]


def test_frontera_routes_gpu_queues_and_keeps_undated_files(spark):
    rows = [("x.log", 1, "|".join(canonical(partition="rtx"))), ("x.log", 2, "|".join(canonical(partition="rtx-dev2")))]
    out = fd.normalize_feed(lines_df(spark, "frontera", rows), fd.PROFILES["frontera"], AS_OF).output
    assert [r.resource for r in out.orderBy("line_no").collect()] == ["TACC Frontera GPU", "TACC Frontera"]


def test_anvil_repairs_spilled_names_and_rewrites_accounts(spark):
    fields = canonical(account="ai240123-gpu", partition="GPU-debug", jobname="a")
    line = "|".join(fields + ["b", "c"])
    rows = [("20250601", 1, line), ("20250602", 1, "|".join(canonical(account="xai1")))]
    out = fd.normalize_feed(lines_df(spark, "anvil", rows), fd.PROFILES["anvil"], AS_OF).output.collect()
    assert len(out) == 1
    assert out[0].resource == "Purdue-Anvil-GPU"
    assert out[0].fields[5] == "NAIRR240123"
    assert out[0].fields[25] == "a!b!c" and len(out[0].fields) == 26


def test_bridges2_maps_accounts_pads_and_routes(spark):
    def short(account, queue):
        f = canonical(account=account, partition=queue)
        del f[21]  # no reqtres
        del f[4]   # no qos
        return "|".join(f)
    sheets = spark.createDataFrame([("psc", 1, "CIS1P", "NAIRR1"), ("psc", 2, "cis2p", None),
                                    ("psc", 3, "cis3p", "nairr3")],
                                   "sheet string, row_no long, site_account string, project string")
    amap = fd.build_account_map(sheets)
    rows = [("2025-06-01.jobs", 1, short("cis1p", "RM-shared")), ("2025-06-01.jobs", 2, short("cis2p", "RM")),
            ("2025-06-01.jobs", 3, short("cis3p", "GPU-small")), ("2025-06-01.jobs", 4, short("cis3p", "gpu")),
            ("2025-06-01.jobs", 5, short("CIS1P", "RM"))]
    out = fd.normalize_feed(lines_df(spark, "bridges2", rows), fd.PROFILES["bridges2"], AS_OF, amap).output
    got = [(r.line_no, r.resource, r.fields[4], r.fields[5], r.fields[21], len(r.fields))
           for r in out.orderBy("line_no").collect()]
    assert got == [(1, "PSC-Bridges-2-Regular-Memory", "N/A", "nairr1", "", 26),
                   (3, "PSC-Bridges-2-GPU", "N/A", "nairr3", "", 26)]


def test_lonestar6_builds_canonical_fields(spark):
    header = "JobID|User|Account|Start|End|Submit|Partition|Timelimit|JobName|State|NNodes|ReqCPUS|NodeList"
    rec = "7|u1|nairr9|2025-06-01T00:00:00|2025-06-02T01:00:05|2025-05-31T23:00:00|gpu-a100|1:00:00|j|COMPLETED|2|256|n[1-2]"
    pending = "8|u1|nairr9|None|Unknown|2025-05-31T23:00:00|normal|1:00:00|j|PENDING|1|128|None"
    rows = [("2025-06-01.txt", 1, header), ("2025-06-01.txt", 2, rec), ("2025-06-01.txt", 3, pending),
            ("2025-06-01.txt", 4, "9|u1|nairr9|2025")]
    res = fd.normalize_feed(lines_df(spark, "lonestar6", rows), fd.PROFILES["lonestar6"], AS_OF)
    out = {r.line_no: r for r in res.output.collect()}
    f = out[2].fields
    assert out[2].resource == "TACC-Lonestar6-GPU"
    assert f[18] == "256" and f[21] == "gres/gpu=3" and f[22] == "gres/gpu=3"
    assert f[14] == "1500:5"  # 25 h 5 s
    assert f[2] == "N/A" and f[7] == "0" and f[11] == f[12]
    assert out[3].fields[14] == "" and out[3].resource == "TACC-Lonestar6"
    assert [r.line_no for r in res.rejects.collect()] == [4]


def test_lonestar6_unknown_queue_fails(spark):
    header = "JobID|User|Account|Start|End|Submit|Partition|Timelimit|JobName|State|NNodes|ReqCPUS|NodeList"
    rec = "7|u1|nairr9|None|None|None|mystery|1:00:00|j|PENDING|1|1|n1"
    df = lines_df(spark, "lonestar6", [("2025-06-01.txt", 1, header), ("2025-06-01.txt", 2, rec)])
    with pytest.raises(Exception, match="unknown lonestar6 queue"):
        fd.normalize_feed(df, fd.PROFILES["lonestar6"], AS_OF).output.collect()


def docs_df(spark, feed, docs):
    return spark.createDataFrame([(i, feed, name, False, body) for i, (name, body) in enumerate(docs)],
                                 "file_id long, feed string, source_file string, gzipped boolean, body string")


def job(account, user="__missing__", **extra):
    j = {"job_id": 1, "account": account, "group": "grp1", "time": {"submission": 0, "start": 60, "end": 3660},
         "tres": {"allocated": [{"type": "cpu", "count": 4}, {"type": "gres", "name": "gpu", "count": 2}]},
         "nodes": "n[01-03],m7"}
    if user != "__missing__":
        j["user"] = user
    j.update(extra)
    return j


def test_delta_maps_charge_ids_and_skips_corrupt_files(spark):
    sheets = spark.createDataFrame([("ncsa", 1, "abcd", "NAIRR5")], "sheet string, row_no long, site_account string, project string")
    body = json.dumps({"meta": {}, "jobs": [job("abcd-delta-gpu"), job("zzzz-delta-cpu"), job("ABCD-delta-cpu")]})
    docs = [("2025-06-01.json", body), ("2025-06-02.json", '{"jobs": [{"a": 1'), ("x2025-06-03.json", body)]
    res = fd.normalize_feed(docs_df(spark, "delta", docs), fd.PROFILES["delta"], AS_OF, fd.build_account_map(sheets))
    out = res.output.collect()
    assert [(r.resource, r.position, json.loads(r.job)["account"]) for r in out] == [("delta-gpu", 0, "nairr5")]
    assert json.loads(out[0].job)["tres"]["allocated"][0]["count"] == 4
    assert [r.source_file for r in res.rejects.collect()] == ["2025-06-02.json"]


def test_neocortex_fills_missing_users_and_fails_on_corrupt_files(spark):
    sheets = spark.createDataFrame([("psc", 1, "CIS9P", "nairr9")], "sheet string, row_no long, site_account string, project string")
    body = json.dumps({"jobs": [job("cis9p", None), job("cis9p"), job("cis9p", ""), job("CIS9P", None)]})
    res = fd.normalize_feed(docs_df(spark, "neocortex", [("n_2025-06-01.json", body)]), fd.PROFILES["neocortex"],
                            AS_OF, fd.build_account_map(sheets))
    users = [json.loads(r.job)["user"] for r in res.output.orderBy("position").collect()]
    assert users == ["grp1", "grp1", ""]
    bad = docs_df(spark, "neocortex", [("n_2025-06-01.json", "{")])
    with pytest.raises(Exception, match="undecodable"):
        fd.normalize_feed(bad, fd.PROFILES["neocortex"], AS_OF, fd.build_account_map(sheets)).output.collect()


def test_dgx_takes_account_from_file_name(spark):
    body = json.dumps({"meta": {"k": 1}, "jobs": [job("root"), {"job_id": 2}]})
    out = fd.normalize_feed(docs_df(spark, "dgx", [("x.y.proj7.2025-06-05.json", body)]), fd.PROFILES["dgx"],
                            AS_OF).output.collect()
    assert [json.loads(r.job)["account"] for r in out] == ["proj7", "proj7"]


def test_json_job_typing(spark):
    body = json.dumps({"jobs": [job("proj7", "u")]})
    out = fd.normalize_feed(docs_df(spark, "dgx", [("x.y.proj7.2025-06-05.json", body)]), fd.PROFILES["dgx"], AS_OF).output
    row = jb.typed_feed(out).collect()[0]
    assert (row.cores, row.gpus, row.nodes) == (4, 2, 4)
    assert str(row.start) == "1970-01-01 00:01:00"


def test_job_facts_latest_file_wins(spark):
    a = "|".join(canonical(state="RUNNING"))
    b = "|".join(canonical(state="COMPLETED"))
    rows = [("2025-06-01.txt", 1, a), ("2025-06-03.txt", 5, b), ("2025-06-02.txt", 9, a)]
    feed = fd.normalize_feed(lines_df(spark, "vista", rows), fd.PROFILES["vista"], AS_OF).output
    facts = jb.job_facts(jb.union_job_feeds([feed])).collect()
    assert len(facts) == 1 and facts[0].state == "COMPLETED"
    assert facts[0].wall_seconds == 3600 and facts[0].wait_seconds == 3600 and facts[0].gpus == 0


def test_gpu_backfill_only_above_high_water_mark(spark):
    df = spark.createDataFrame([("10", "rtx", 3, 0), ("11", "rtx", 3, 0), ("12", "normal", 3, 0)],
                               "job_id string, queue string, nodes long, gpus long")
    got = {r.job_id: r.gpus for r in jb.backfill_gpu_count(df, staged_max_id=10).collect()}
    assert got == {"10": 0, "11": 12, "12": 0}
    hw = spark.createDataFrame([(10,)], "max_id long")
    got = {r.job_id: r.gpus for r in jb.backfill_gpu_count(df, staged_max_id=hw).collect()}
    assert got == {"10": 0, "11": 12, "12": 0}


def test_node_count_of_host_lists(spark):
    df = spark.createDataFrame([("a[001-003,007],b12",), ("c1",), ("",)], "n string")
    assert [r.c for r in df.select(jb.node_count(F.col("n")).alias("c")).collect()] == [5, 1, 0]


def test_the_date_of_a_file_is_computed_once_a_row(spark):
    rows = spark.createDataFrame([("2024-01-02.txt", "x"), ("0000-01-02.txt", "y"), ("other", "z")], "source_file string, line string")
    kept = select_files(rows, r"^(\d{4})-(\d{1,2})-(\d{1,2})\.txt$", 365, "2024-07-01 00:00:00", True)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("concat_ws(") == 1
    assert [(r["line"], str(r["file_date"])) for r in kept.collect()] == [("x", "2024-01-02"), ("y", "None"), ("z", "None")]


def test_bridges2_builds_each_array_of_fields_once(spark):
    sheets = spark.createDataFrame([("psc", 1, "cis1p", "nairr1")], "sheet string, row_no long, site_account string, project string")
    rows = lines_df(spark, "bridges2", [("2025-06-01.jobs", 1, "|".join(canonical()))])
    records = fd.normalize_feed(rows, fd.PROFILES["bridges2"], AS_OF, fd.build_account_map(sheets)).records
    assert records._jdf.queryExecution().optimizedPlan().toString().count("array_insert(") == len(fd.PROFILES["bridges2"].inserts)
