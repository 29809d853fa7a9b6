"""Raw site files as they are read, and the files that jobs write."""

import csv
import glob
import gzip
import json
import os

from allocstar.operators.feeds import read_json_files, read_log_files
from allocstar.sources.sinks import write_feed, write_json_jobs, write_routed_log


def _read(folder, pattern="part-*"):
    texts = []
    for path in sorted(glob.glob(os.path.join(folder, "**", pattern), recursive=True)):
        with open(path, encoding="utf-8", newline="") as f:
            texts.append((os.path.relpath(os.path.dirname(path), folder), f.read()))
    return texts


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark, scratch):
    long = [f"{i}|{'x' * (i % 90)}" if i % 7 else "" for i in range(1, 3001)]
    with open(f"{scratch}/2025-06-01.txt", "w") as f:
        f.write("\n".join(long))
    with open(f"{scratch}/2025 06.log", "wb") as f:  # made up: broken characters and Windows line ends
        f.write(b"a|\xff\xfeb\r\n\r\nZo\xc3\xab|\xc3\r\n")
    with gzip.open(f"{scratch}/2025-06-02.txt.gz", "wt") as f:
        f.write("p\n\nq\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        df = read_log_files(spark, scratch, "vista")
        assert df.select("line").rdd.getNumPartitions() > 3
        got = {(r["source_file"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("2025-06-01.txt", i): line for i, line in enumerate(long, 1) if line}
    want |= {("2025 06.log", 1): "a|b", ("2025 06.log", 3): "Zoë|", ("2025-06-02.txt.gz", 1): "p", ("2025-06-02.txt.gz", 3): "q"}
    assert {(name.replace("%20", " "), n): line for (name, n), line in got.items()} == want


def test_json_documents_are_read_whole(spark, scratch):
    with gzip.open(f"{scratch}/a.json.gz", "wb") as f:  # made up: a broken character inside a name
        f.write(b'{"jobs":\n[{"name":"x\xffy"}]}')
    (row,) = read_json_files(spark, scratch, "delta").collect()
    assert row["source_file"] == "a.json.gz" and json.loads(row["body"]) == {"jobs": [{"name": "xy"}]}


def test_written_job_documents_keep_or_drop_the_rest_of_the_file(spark, scratch):
    rows = spark.createDataFrame([("R", 1, "f.json", 1, '{"id":2}'), ("R", 1, "f.json", 0, '{"id":1}')],
                                 "resource string, file_id long, source_file string, position int, job string")
    bodies = spark.createDataFrame([(1, '{"meta":{"v":1},"jobs":[0]}')], "file_id long, body string")
    for keep, rest in ((True, {"meta": {"v": 1}}), (False, {})):
        write_json_jobs(rows, bodies, f"{scratch}/{keep}", keep)
        ((folder, text),) = _read(f"{scratch}/{keep}")
        assert folder == "resource=R/source_file=f.json"
        assert json.loads(text) == {"jobs": [{"id": 1}, {"id": 2}], **rest}


def test_written_feeds_and_logs_read_back_in_order(spark, scratch):
    rows = [(2, 'say "hi"', None), (1, "a,b", "é"), (3, "two\nlines", "")]
    df = spark.createDataFrame(rows, "position int, name string, note string")
    write_feed(df, f"{scratch}/csv", "csv", order_by=["position"], drop=["position"])
    lines = [row for _, text in _read(f"{scratch}/csv") for row in csv.reader(text.splitlines(keepends=True))]
    assert lines == [["a,b", "é"], ['say "hi"', ""], ["two\nlines", ""]]
    write_feed(df, f"{scratch}/json", "json", order_by=["position"])
    assert [json.loads(line)["position"] for _, text in _read(f"{scratch}/json") for line in text.splitlines()] == [1, 2, 3]
    log = spark.createDataFrame([("R", "d.log", 2, ["b", "x|y"]), ("R", "d.log", 1, ["a", None])],
                                "resource string, source_file string, line_no int, fields array<string>")
    write_routed_log(log, f"{scratch}/log", quoted=True)
    assert _read(f"{scratch}/log") == [("resource=R/source_file=d.log", 'a|\nb|"x|y"\n')]
