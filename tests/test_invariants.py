"""Laws the warehouse and the incremental jobs must keep, on the small table sets."""

import datetime as dt
import os

from pyspark.sql import functions as F

from allocstar.functions.dates import date_of_day_id, day_id
from allocstar.operators import aggregates as agg
from allocstar.operators import feeds as fd
from allocstar.operators import jobs as jb
from allocstar.operators import realm as rl
from allocstar.operators.warehouse import AllocationWarehouse
from allocstar.plans import allocations, jobs as job_plans
from allocstar.sources.tables import Tables
from allocstar.streaming.action_aggregates import MONTH_COLUMNS, MonthAggregateMaintainer, stream_action_aggregates
from allocstar.streaming.job_feed import stream_job_feed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_live_mapped_fact_is_in_the_lineage_once(spark, sf01):
    wh = AllocationWarehouse(Tables(spark, sf01))
    lineage = wh.lineage
    assert lineage.groupBy("action_resource_id").count().where("count > 1").count() == 0
    assert lineage.count() == wh.facts.count()
    assert lineage.join(wh.facts, "action_resource_id", "left_anti").count() == 0


def test_period_totals_agree(spark, sf01):
    summary = allocations.allocation_warehouse_build(spark, sf01)
    totals = summary.groupBy("unit").agg(F.sum("resource_action_count").alias("n"),
                                         F.sum("total_requested").alias("r"), F.sum("total_awarded").alias("a"),
                                         F.sum("total_recommended").alias("c")).collect()
    assert len(totals) == 4
    assert len({(t.n, t.r, t.a, t.c) for t in totals}) == 1


def test_month_series_sums_to_resource_totals(spark, sf01):
    wh = AllocationWarehouse(Tables(spark, sf01))
    realm = wh.realm()
    monthly = rl.realm_timeseries(realm, ["total_requested", "total_recommended"], "month", group_by="resource")
    whole = rl.realm_aggregate(realm, ["total_requested", "total_recommended"], group_by="resource")
    summed = monthly.groupBy("id").agg(F.sum("total_requested").alias("total_requested"),
                                       F.sum("total_recommended").alias("total_recommended"))
    assert rows(summed) == rows(whole.select("id", "total_requested", "total_recommended"))


def test_award_statistic_is_null_for_groups_without_awards(spark, sf01):
    wh = AllocationWarehouse(Tables(spark, sf01))
    out = rl.realm_aggregate(wh.realm(), ["total_awarded", "total_requested"], group_by="resource").collect()
    facts = wh.day_aggregate.groupBy("resource_id").agg(F.count("total_awarded").alias("n")).collect()
    none = {r.resource_id for r in facts if r.n == 0}
    assert {r.id for r in out if r.total_awarded is None} == none


def _changed(staging, ts):
    arid = F.col("action_resource_id")
    moved = arid % 5 == 0
    deleted = F.col("action_id") % 7 == 0
    d = date_of_day_id(F.col("day_id"))
    out = (staging.withColumn("requested", F.when(arid % 3 == 0, F.col("requested") + 1).otherwise(F.col("requested")))
           .withColumn("action_is_deleted", F.when(deleted, F.lit(1)).otherwise(F.col("action_is_deleted")))
           .withColumn("day_id", F.when(moved, day_id(F.add_months(d, 2))).otherwise(F.col("day_id"))))
    changed = (arid % 3 == 0) | moved | deleted
    return out.withColumn("last_modified", F.when(changed, F.lit(ts)).otherwise(F.col("last_modified")))


def test_refresh_equals_full_rebuild(spark, sf01, scratch):
    t = Tables(spark, sf01)
    old = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    new = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    wh = AllocationWarehouse(t, run_ts=F.lit(old))
    wh.staging.write.parquet(f"{scratch}/before")
    before = spark.read.parquet(f"{scratch}/before")
    current = agg.aggregate_by_period(wh.facts_from(before), units=("month",)).drop("unit", "year")
    _changed(before, new).write.parquet(f"{scratch}/after")
    after = spark.read.parquet(f"{scratch}/after")
    refreshed = agg.refresh_aggregates(current, before, after, "month", F.lit(new), F.lit(new),
                                       wh.resource_map, t.alloc_resources)
    rebuilt = agg.aggregate_by_period(wh.facts_from(after), units=("month",)).drop("unit", "year")
    assert rows(refreshed.select(*MONTH_COLUMNS)) == rows(rebuilt.select(*MONTH_COLUMNS))


def test_streamed_month_aggregates_equal_batch_and_survive_restart(spark, sf001, scratch):
    t = Tables(spark, sf001)
    t.alloc_amounts.repartition(4, F.xxhash64("action_resource_id")).write.parquet(f"{scratch}/in")
    wh = AllocationWarehouse(t)
    first = spark.read.parquet(f"{scratch}/in").inputFiles()
    # a first run over part of the files, then a restart that finds the rest
    spark.read.parquet(*first[:2]).write.mode("append").parquet(f"{scratch}/stream")
    stream_action_aggregates(spark, wh, f"{scratch}/stream", f"{scratch}/ckpt", f"{scratch}/state")
    spark.read.parquet(*first[2:]).write.mode("append").parquet(f"{scratch}/stream")
    streamed = stream_action_aggregates(spark, wh, f"{scratch}/stream", f"{scratch}/ckpt", f"{scratch}/state")
    batch = agg.aggregate_by_period(wh.facts, units=("month",)).select(*MONTH_COLUMNS)
    assert rows(streamed) == rows(batch)


def test_resent_facts_leave_their_old_month_and_a_replayed_batch_changes_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    os.mkdir(f"{scratch}/later")
    for name in os.listdir(sf001):
        if name != "alloc_actions.parquet":
            os.symlink(f"{sf001}/{name}", f"{scratch}/later/{name}")
    t.alloc_actions.withColumn("date_resolved", F.col("date_resolved") + F.expr("interval 70 days")) \
        .write.parquet(f"{scratch}/later/alloc_actions.parquet")
    wh, later = AllocationWarehouse(t), AllocationWarehouse(Tables(spark, f"{scratch}/later"))
    resent = F.col("action_resource_id") % 3 == 0
    maintainer = MonthAggregateMaintainer(spark, wh, f"{scratch}/state")
    maintainer.process(t.alloc_amounts, 0)
    maintainer.wh = later
    for _ in range(2):
        maintainer.process(t.alloc_amounts.where(resent), 1)
        expected = wh.facts_from(wh.staging.where(~resent).unionByName(later.staging.where(resent)))
        assert rows(maintainer.latest()) == rows(agg.aggregate_by_period(expected, units=("month",)).select(*MONTH_COLUMNS))


def test_streamed_feed_equals_batch_without_repeats(spark, sf01, scratch):
    t = Tables(spark, sf01)
    lines = t.log_lines.where(F.col("feed") == "bridges2")
    files = [r.source_file for r in lines.select("source_file").distinct().orderBy("source_file").collect()]
    amap = fd.build_account_map(t.account_sheets)
    half = files[: len(files) // 2]
    for i, group in enumerate([half, files[len(half):]]):
        (lines.where(F.col("source_file").isin(group)).select("feed", "source_file", "line_no", "line")
         .write.mode("append").partitionBy("source_file").parquet(f"{scratch}/in"))
        out = stream_job_feed(spark, f"{scratch}/in", fd.PROFILES["bridges2"], f"{scratch}/ckpt",
                              f"{scratch}/out", job_plans.AS_OF, amap, max_files_per_trigger=50)
    batch = fd.normalize_feed(lines, fd.PROFILES["bridges2"], job_plans.AS_OF, amap).output
    cols = ["resource", "source_file", "line_no", "fields"]
    assert out.count() == out.select("source_file", "line_no").distinct().count()
    assert rows(out.select(*cols)) == rows(batch.select(*cols))


def test_usage_split_conserves_run_time(spark, sf01):
    facts = job_plans.facts(Tables(spark, sf01))
    ran = facts.where(F.col("end") > F.col("start"))
    whole = ran.groupBy("resource").agg(F.sum(F.col("cores") * F.col("wall_seconds") / 3600.0).alias("h"))
    by_day = jb.usage_by_day(facts).groupBy("resource").agg(F.sum("core_hours").alias("h"))
    by_month = jb.usage_by_month(facts).groupBy("resource").agg(F.sum("core_hours").alias("h"))
    w = {r.resource: r.h for r in whole.collect()}
    for split in (by_day, by_month):
        s = {r.resource: r.h for r in split.collect()}
        assert s.keys() == w.keys()
        for k in w:
            assert abs((s[k] or 0) - (w[k] or 0)) <= 1e-6 * max(1.0, abs(w[k] or 0))


def test_job_facts_are_unique_per_key(spark, sf01):
    facts = job_plans.facts(Tables(spark, sf01))
    assert facts.groupBy("resource", "job_id", "submit").count().where("count > 1").count() == 0


def test_top_series_sums_to_month_totals(spark, sf01):
    usage = jb.usage_by_month(job_plans.facts(Tables(spark, sf01)))
    series = rl.top_series(usage, "month_id", "resource", "core_hours", 5, "Other")
    a = {r.month_id: r.s for r in series.groupBy("month_id").agg(F.sum("core_hours").alias("s")).collect()}
    b = {r.month_id: r.s for r in usage.groupBy("month_id").agg(F.sum("core_hours").alias("s")).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 * max(1, b[k]) for k in a)
    assert series.select("series").distinct().count() <= 6


def test_job_rows_are_not_shuffled_before_deduplication(spark, sf01):
    t = Tables(spark, sf01)
    typed = job_plans.typed_jobs(t)
    plan = typed._jdf.queryExecution().executedPlan().toString()
    # lookups (account maps, file headers) are broadcast; feed rows only meet broadcast hash joins
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_rebuilt_aggregates_keep_no_partitions_of_an_earlier_build(spark, sf01):
    """A later build over other tables replaces every year partition, whatever the session's
    default overwrite mode; sf0.1 has 2024 facts, sf0.01 none."""
    import os
    from allocstar.plans import allocations
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        wider = os.path.join(os.path.dirname(sf01), "sf0.1")
        assert allocations.aggregate_by_day(spark, wider).where("year = 2024").count() > 0
        assert allocations.aggregate_by_day(spark, sf01).where("year = 2024").count() == 0
        summary = allocations.allocation_warehouse_build(spark, wider)
        assert summary.where("period_id >= 202400000").count() > 0
        summary = allocations.allocation_warehouse_build(spark, sf01)
        assert summary.where("period_id >= 202400000").count() == 0
    finally:
        spark.conf.set(key, before)
