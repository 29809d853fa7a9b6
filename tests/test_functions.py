"""Worked examples of the column helpers and row-level feed rules."""

import datetime as dt

from pyspark.sql import functions as F

from allocstar.functions.dates import day_id, local_wall_clock, parse_instant, parse_wall_clock
from allocstar.functions.text import code_label, slug, split_quoted
from allocstar.operators.feeds import file_date, select_files


def one(spark, expr, data=None, schema="x string"):
    df = spark.createDataFrame(data or [("",)], schema)
    return df.select(expr.alias("v")).collect()[0]["v"]


def test_slug_stops_at_parenthesis_without_trimming(spark):
    assert one(spark, slug(F.lit("Big Iron (GPU)"))) == "Big-Iron-"
    assert one(spark, slug(F.lit("(Legacy) Cluster"))) == "-Legacy--Cluster"
    assert one(spark, slug(F.lit("Ünïcode Nodes_2"))) == "Ünïcode-Nodes_2"


def test_code_label_reads_hyphens_as_spaces(spark):
    assert one(spark, code_label(F.lit("TACC-Frontera-GPU"))) == "TACC Frontera GPU"


def test_quoted_split_keeps_pipes_inside_quotes(spark):
    line = 'a||"x|""y"|z|'
    assert one(spark, split_quoted(F.lit(line))) == ["a", "", 'x|"y', "z", ""]
    assert one(spark, split_quoted(F.lit(""))) == [""]


def test_new_york_day_of_an_utc_instant(spark):
    # 03:00 UTC on 1 January is still 31 December in New York (a leap year: day 366)
    ts = F.lit(dt.datetime(2025, 1, 1, 3, 0, tzinfo=dt.timezone.utc))
    assert one(spark, day_id(F.to_date(local_wall_clock(ts)))) == 202400366
    ts2 = F.lit(dt.datetime(2025, 2, 1, 15, 0, tzinfo=dt.timezone.utc))
    assert one(spark, day_id(F.to_date(local_wall_clock(ts2)))) == 202500032


def test_local_time_ignores_session_zone(spark):
    ts = F.lit(dt.datetime(2024, 7, 1, 12, 0, tzinfo=dt.timezone.utc))
    before = one(spark, local_wall_clock(ts))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = one(spark, local_wall_clock(ts))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == dt.datetime(2024, 7, 1, 8, 0)


def test_parse_instant_forms(spark):
    expected = dt.datetime(2024, 10, 1, 13, 45)
    for text in ["2024-10-01T13:45Z", "2024-10-01T13:45:00Z", "2024-10-01 13:45:00", "2024-10-01T15:45:00+02:00"]:
        got = one(spark, F.date_format(parse_instant(F.lit(text)), "yyyy-MM-dd HH:mm:ss"))
        assert got == expected.strftime("%Y-%m-%d %H:%M:%S"), text
    assert one(spark, parse_instant(F.lit("not a date"))) is None


def test_parse_wall_clock_rejects_placeholders(spark):
    assert one(spark, parse_wall_clock(F.lit("2024-01-03T01:58:04"))) == dt.datetime(2024, 1, 3, 1, 58, 4)
    for text in ["Unknown", "None", "2024-02-30T00:00:00", ""]:
        assert one(spark, parse_wall_clock(F.lit(text))) is None


def test_file_dates_accept_unpadded_and_reject_bad_names(spark):
    regex = r"^(\d{4})-(\d{1,2})-(\d{1,2})\.log$"
    rows = [("2025-1-5.log",), ("20xx-01-01.log",), ("README",), ("2025-02-30.log",)]
    df = spark.createDataFrame(rows, "source_file string").select(file_date(F.col("source_file"), regex).alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2025, 1, 5), None, None, None]


def test_rescan_window(spark):
    # as of 2025-01-31 05:00 with 30 days: a file of 01-01 is too old, 01-02 is read
    rows = [("2025-01-01.json",), ("2025-01-02.json",), ("2026-01-01.json",), ("undated.json",)]
    df = spark.createDataFrame(rows, "source_file string")
    regex = r"^(\d{4})-(\d{1,2})-(\d{1,2})\.json$"
    kept = select_files(df, regex, 30, "2025-01-31 05:00:00", keep_undated=False)
    assert sorted(r.source_file for r in kept.collect()) == ["2025-01-02.json", "2026-01-01.json"]
    kept = select_files(df, regex, 30, "2025-01-31 05:00:00", keep_undated=True)
    assert "undated.json" in [r.source_file for r in kept.collect()]
