"""Allocation warehouse jobs: staging, aggregates, statistics and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.functions.dates import day_id
from allocstar.operators import aggregates as agg
from allocstar.operators import realm as rl
from allocstar.operators import request_paths as rp
from allocstar.operators import staging as stg
from allocstar.operators import summaries as sm
from allocstar.operators.warehouse import (ACTION_STAT_NAMES, AllocationWarehouse, drill_through as _drill,
                                           export_raw_records as _export, lookup_raw_records)
from allocstar.session import work_dir
from allocstar.sources.snapshots import publish
from allocstar.sources.tables import Tables

# Time stamp of the nightly run that the registered jobs represent.
NIGHTLY_RUN_TS = "timestamp'2025-07-01 00:00:00Z'"


def warehouse(spark: SparkSession, tables_dir: str, run_ts: str | None = NIGHTLY_RUN_TS) -> AllocationWarehouse:
    return AllocationWarehouse(Tables(spark, tables_dir), run_ts=F.expr(run_ts) if run_ts else None)


def _days(d1: str, d2: str) -> tuple[int, int]:
    import datetime as _dt
    a, b = _dt.date.fromisoformat(d1), _dt.date.fromisoformat(d2)
    return a.year * 100000 + a.timetuple().tm_yday, b.year * 100000 + b.timetuple().tm_yday


def _replace(writer, path: str) -> None:
    """Replace a whole partitioned table: a full rebuild must not keep partitions (years, units)
    of an earlier build, even where the session's default overwrite mode is dynamic."""
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


# ---------------------------------------------------------------- staging and maps

def pi_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stg.pi_as_of_request(t.alloc_requests, t.alloc_people)


def stage_resource_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the staging table (stamped with the run time), then read it back."""
    wh = warehouse(spark, tables_dir)
    path = work_dir(spark, tables_dir, "warehouse", "staging")
    wh.staging.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*stg.STAGING_COLUMNS)


def map_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).resource_map


def action_allocation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).allocation_dates


def request_allocation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).request_dates


# ---------------------------------------------------------------- aggregates

def aggregate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day aggregate, written partitioned by year."""
    wh = warehouse(spark, tables_dir)
    path = work_dir(spark, tables_dir, "warehouse", "fact_by_day")
    _replace(wh.day_aggregate.write.partitionBy("year"), path)
    out = spark.read.parquet(path)
    return out.select("day_id", "year", *stg.GROUP_KEYS, *agg.MEASURES, "action_resource_ids")


def aggregate_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, quarter and year aggregates from one scan, one table per unit partitioned by year."""
    wh = warehouse(spark, tables_dir)
    base = work_dir(spark, tables_dir, "warehouse", "fact_by_period")
    _replace(wh.period_aggregates.write.partitionBy("unit", "year"), base)
    out = spark.read.parquet(base)
    return out.select("unit", "period_id", "year", *stg.GROUP_KEYS, *agg.MEASURES)


def aggregate_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).lineage


def allocation_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full nightly build: dimensions, staging, resource map, period aggregates and lineage.

    Staging is written first and every later table reads it back, so the
    source joins run once. Returns a per-period summary of the written tables.
    """
    wh = warehouse(spark, tables_dir)
    root = work_dir(spark, tables_dir, "warehouse", "build")
    for name, df in wh.dimensions.items():
        df.write.mode("overwrite").parquet(f"{root}/dim_{name}")
    wh.staging.write.mode("overwrite").parquet(f"{root}/staging")
    wh.resource_map.write.mode("overwrite").parquet(f"{root}/resource_map")
    staging = spark.read.parquet(f"{root}/staging")
    facts = wh.facts_from(staging)
    _replace(agg.aggregate_by_day(facts).write.partitionBy("year"), f"{root}/fact_by_day")
    day = spark.read.parquet(f"{root}/fact_by_day")
    _replace(agg.aggregate_by_period(facts).write.partitionBy("unit", "year"), f"{root}/fact_by_period")
    agg.aggregate_lineage(day).write.mode("overwrite").parquet(f"{root}/fact_by_day_lineage")
    periods = spark.read.parquet(f"{root}/fact_by_period")
    summary = agg.period_totals(day, "day", "day_id")
    for unit in ("month", "quarter", "year"):
        summary = summary.unionByName(agg.period_totals(periods.where(F.col("unit") == unit), unit, "period_id"))
    return summary.select("unit", F.col("period_id").cast("int"), "groups", "resource_action_count",
                          "total_requested", "total_awarded", "total_recommended")


# ---------------------------------------------------------------- statistics

def resource_month_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested, recommended and awarded units per resource and month, with project and PI counts."""
    wh = warehouse(spark, tables_dir)
    realm = wh.realm()
    out = rl.realm_timeseries(realm, ACTION_STAT_NAMES, "month", group_by="resource", period_name="month_id")
    return out.select(F.col("id").alias("resource_id"), F.col("name").alias("resource"), "month_id",
                      "active_pi_count", "active_project_count", "active_resource_count",
                      "total_requested", "total_recommended", "total_awarded")


def active_counts_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active PIs, projects and resources in every range of months, from stored daily summaries."""
    activity = publish(sm.daily_activity(warehouse(spark, tables_dir).facts), work_dir(spark, tables_dir, "warehouse", "daily_activity"))
    return sm.active_counts_by_month_range(activity)


def request_paths(spark: SparkSession, tables_dir: str, least_share: float = 0.05) -> DataFrame:
    """Usual paths of requests: action types that follow each other in at least a share of them."""
    t = Tables(spark, tables_dir)
    return rp.request_paths(t.alloc_actions, stg.scope_to_process(t.alloc_requests), t.lookup_codes, least_share)


def actions_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return rl.by_every_dimension(wh.realm(), ACTION_STAT_NAMES)


def allocation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    start, end = _days("2024-01-01", "2024-12-31")
    return rl.realm_aggregate(wh.realm(), ["active_pi_count", "active_project_count", "active_resource_count",
                                           "total_requested", "total_recommended", "total_awarded"],
                              start_day=start, end_day=end)


def actions_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    out = rl.realm_timeseries(wh.realm(), ACTION_STAT_NAMES, "quarter", group_by="action_status_type",
                              period_name="quarter_id")
    return out.select("quarter_id", F.col("id").alias("action_status_type_id"), "name", *ACTION_STAT_NAMES)


def filter_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals restricted to some resources and some PI organizations at once."""
    wh = warehouse(spark, tables_dir)
    facts = wh.day_aggregate
    facts = rl.filter_by_dimension(facts, "resource_id", range(2000, 2015), wh.resource_codes)
    facts = rl.filter_by_dimension(facts, "pi_organization_id", range(1000, 1060), wh.dimensions["organizations"])
    return rl.realm_timeseries(wh.realm(facts), ACTION_STAT_NAMES, "month", period_name="month_id")


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered members of the PI dimension for menus."""
    from allocstar.operators.ordering import with_position
    people = warehouse(spark, tables_dir).dimensions["people"]
    members = people.select("id", F.col("long_name").alias("name"), "short_name")
    return with_position(members, [F.col("id").asc()], "order_id")


def describe_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sorted labels of chosen resource-dimension members, for a filter caption."""
    from allocstar.functions.text import code_label
    from allocstar.operators.ordering import with_position
    codes = warehouse(spark, tables_dir).resource_codes
    labels = codes.where(F.col("id").between(2000, 2040)).select(code_label("code").alias("label")).distinct()
    return with_position(labels, [F.col("label").asc()], "order_id")


def build_filter_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.build_filter_lists(warehouse(spark, tables_dir).realm())


def drill_through(spark: SparkSession, tables_dir: str, first_day: str = "2023-08-01",
                  last_day: str = "2024-03-31", status_ids=(400,)) -> DataFrame:
    """Resources and PIs behind the figures of chosen action statuses (400 is Approved)
    over an inclusive local-day range; by default the approved actions of August 2023 to March 2024."""
    start, end = _days(first_day, last_day)
    return _drill(warehouse(spark, tables_dir), start, end, status_ids=list(status_ids))


def export_raw_records(spark: SparkSession, tables_dir: str, first_day: str = "2023-08-01",
                       last_day: str = "2024-10-31") -> DataFrame:
    """Raw-record export over an inclusive local-day range (August 2023 to October 2024 by default)."""
    start, end = _days(first_day, last_day)
    return _export(warehouse(spark, tables_dir), start, end)


def lookup_raw_record(spark: SparkSession, tables_dir: str, fact_ids: DataFrame) -> DataFrame:
    return lookup_raw_records(warehouse(spark, tables_dir), fact_ids)


# ---------------------------------------------------------------- dimensions

def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return warehouse(spark, tables_dir).dimensions


def dim_opportunities(spark, tables_dir):
    return _dims(spark, tables_dir)["opportunities"]


def dim_allocation_types(spark, tables_dir):
    return _dims(spark, tables_dir)["allocation_types"]


def dim_request_types(spark, tables_dir):
    return _dims(spark, tables_dir)["request_types"]


def dim_action_types(spark, tables_dir):
    return _dims(spark, tables_dir)["action_types"]


def dim_action_status_types(spark, tables_dir):
    return _dims(spark, tables_dir)["action_status_types"]


def dim_request_masters(spark, tables_dir):
    return _dims(spark, tables_dir)["request_masters"]


def dim_organizations(spark, tables_dir):
    return _dims(spark, tables_dir)["organizations"]


def dim_people(spark, tables_dir):
    return _dims(spark, tables_dir)["people"]


def dim_resources(spark, tables_dir):
    return _dims(spark, tables_dir)["resources"]


def dim_resource_types(spark, tables_dir):
    return _dims(spark, tables_dir)["resource_types"]


def dim_unit_types(spark, tables_dir):
    return _dims(spark, tables_dir)["unit_types"]
