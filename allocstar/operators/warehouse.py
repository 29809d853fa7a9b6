"""The allocation warehouse as one object: staging, facts, aggregates and the realm.

``AllocationWarehouse`` wires the operators over a set of input tables. Every
attribute is a lazy DataFrame; nothing runs until a caller writes or collects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allocstar.functions.dates import DEFAULT_TZ
from allocstar.functions.text import code_label
from allocstar.operators import aggregates as agg
from allocstar.operators import dimensions as dims
from allocstar.operators import realm as rl
from allocstar.operators import staging as stg

ACTION_DIMENSIONS = [
    ("allocation_type", "allocation_type_id"),
    ("opportunity", "opportunity_id"),
    ("request_master", "request_master_id"),
    ("request_type", "request_type_id"),
    ("pi_xrasperson", "pi_person_id"),
    ("pi_organization", "pi_organization_id"),
    ("action_type", "action_type_id"),
    ("action_status_type", "action_status_type_id"),
    ("resource", "resource_id"),
    ("resource_xrastype", "resource_type_id"),
    ("resource_unit_type", "resource_unit_type_id"),
]

ACTION_STAT_NAMES = ["active_pi_count", "active_project_count", "active_resource_count",
                     "total_requested", "total_recommended", "total_awarded"]


class AllocationWarehouse:
    """Lazily built warehouse of one allocations process over a set of input tables."""

    def __init__(self, tables, process: str = dims.PROCESS, tz: str = DEFAULT_TZ, run_ts=None):
        self.t = tables
        self.process = process
        self.tz = tz
        self.run_ts = run_ts

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        return dims.all_dimensions(self.t, self.process)

    @cached_property
    def staging(self) -> DataFrame:
        t = self.t
        return stg.stage_resource_actions(t.alloc_amounts, t.alloc_actions, t.alloc_requests,
                                          t.alloc_people, t.lookup_codes, self.process, self.tz,
                                          run_ts=self.run_ts)

    @cached_property
    def resource_map(self) -> DataFrame:
        return stg.map_resources(self.t.alloc_resources, self.t.lookup_codes)

    def facts_from(self, staging: DataFrame) -> DataFrame:
        return agg.live_mapped_facts(staging, self.resource_map, self.t.alloc_resources)

    @cached_property
    def facts(self) -> DataFrame:
        return self.facts_from(self.staging)

    @cached_property
    def day_aggregate(self) -> DataFrame:
        return agg.aggregate_by_day(self.facts)

    @cached_property
    def period_aggregates(self) -> DataFrame:
        return agg.aggregate_by_period(self.facts)

    @cached_property
    def lineage(self) -> DataFrame:
        return agg.aggregate_lineage(self.day_aggregate)

    @cached_property
    def allocation_dates(self) -> DataFrame:
        return stg.action_allocation_dates(self.t.alloc_actions, self.t.alloc_requests, self.process)

    @cached_property
    def request_dates(self) -> DataFrame:
        return stg.request_allocation_dates(self.allocation_dates)

    @cached_property
    def resource_codes(self) -> DataFrame:
        """Warehouse catalog: ``(id, code)``; fixed size."""
        return F.broadcast(self.t.lookup_codes.where(F.col("kind") == "warehouse_resource")
                           .select(F.col("code_id").alias("id"), F.col("display_name").alias("code")))

    def labels(self) -> dict[str, DataFrame]:
        d = self.dimensions
        name_of = lambda df: df.select("id", "name")
        return {
            "allocation_type": name_of(d["allocation_types"]),
            "opportunity": name_of(d["opportunities"]),
            "request_master": d["request_masters"].select("id", F.col("request_number").alias("name")),
            "request_type": name_of(d["request_types"]),
            "pi_xrasperson": d["people"].select("id", F.col("long_name").alias("name"),
                                                F.col("short_name")),
            "pi_organization": name_of(d["organizations"]),
            "action_type": name_of(d["action_types"]),
            "action_status_type": name_of(d["action_status_types"]),
            "resource": self.resource_codes.select("id", code_label("code").alias("name")),
            "resource_xrastype": name_of(d["resource_types"]),
            "resource_unit_type": name_of(d["unit_types"]),
        }

    def realm(self, facts: DataFrame | None = None) -> rl.Realm:
        """The resource-actions realm over the day aggregate (or other facts with ``day_id``)."""
        labels = self.labels()
        dimensions = {name: rl.Dimension(name, key, labels[name]) for name, key in ACTION_DIMENSIONS}
        return rl.Realm(self.day_aggregate if facts is None else facts, "day_id", dimensions,
                        dict(rl.ACTION_STATS))


def drill_through(wh: AllocationWarehouse, start_day: int, end_day: int,
                  status_ids=None) -> DataFrame:
    """The facts behind matching day aggregates: distinct (resource label, PI long name).

    Each live, mapped fact is behind exactly one day aggregate, so the facts themselves
    are filtered. Facts without a known PI drop."""
    facts = rl.restrict_days(wh.facts, "day_id", start_day, end_day)
    if status_ids is not None:
        facts = facts.where(F.col("action_status_type_id").isin(list(status_ids)))
    people = wh.dimensions["people"].select(F.col("id").alias("pi_person_id"), F.col("long_name").alias("pi"))
    codes = wh.resource_codes.select(F.col("id").alias("resource_id"), code_label("code").alias("resource"))
    return (facts.select("resource_id", "pi_person_id").distinct().join(codes, "resource_id")
            .join(people, "pi_person_id").select("resource", "pi").distinct())


def _fmt_local(c) -> F.Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("N/A"))


RAW_FIELDS = ["resource", "project", "pi_first_name", "pi_last_name", "pi_email",
              "allocation_begin", "allocation_end"]


def raw_records(wh: AllocationWarehouse, facts: DataFrame) -> DataFrame:
    """Raw-record fields of live, mapped facts."""
    facts = facts.select("action_resource_id", "request_id", "resource_id", "request_master_id", "pi_person_id")
    d = wh.dimensions
    projects = d["request_masters"].select(F.col("id").alias("request_master_id"),
                                           F.col("request_number").alias("project"))
    people = d["people"].select(F.col("id").alias("pi_person_id"), F.col("first_name").alias("pi_first_name"),
                                F.col("last_name").alias("pi_last_name"), F.col("email").alias("pi_email"))
    dates = wh.request_dates.select("request_id", _fmt_local("begin_date").alias("allocation_begin"),
                                    _fmt_local("end_date").alias("allocation_end"))
    codes = wh.resource_codes.select(F.col("id").alias("resource_id"), code_label("code").alias("resource"))
    return (facts.join(codes, "resource_id")
            .join(projects, "request_master_id").join(people, "pi_person_id").join(dates, "request_id"))


def export_raw_records(wh: AllocationWarehouse, start_day: int, end_day: int) -> DataFrame:
    """Raw export over an inclusive day range. Rows are distinct unless the range is one day."""
    out = raw_records(wh, rl.restrict_days(wh.facts, "day_id", start_day, end_day)).select(*RAW_FIELDS)
    return out if start_day == end_day else out.distinct()


def lookup_raw_records(wh: AllocationWarehouse, fact_ids: DataFrame) -> DataFrame:
    """Raw-record fields of chosen facts (``action_resource_id``); deleted, unmapped or
    unstaged facts give nothing."""
    chosen = wh.facts.join(fact_ids.select("action_resource_id").distinct(), "action_resource_id", "left_semi")
    return raw_records(wh, chosen).select("action_resource_id", *RAW_FIELDS)
