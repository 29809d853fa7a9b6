"""Period aggregates of the staging fact, the lineage bridge and partial refresh.

One ``groupBy`` per output with map-side partial aggregation; all period units
are produced from a single scan of staging by tagging each fact with its
(unit, period) pairs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allocstar.functions.dates import date_of_day_id, period_id
from allocstar.operators.staging import GROUP_KEYS

MEASURES = ["request_count", "action_count", "resource_action_count",
            "total_requested", "total_awarded", "total_recommended"]


def live_mapped_facts(staging: DataFrame, resource_map: DataFrame, resources: DataFrame) -> DataFrame:
    """Staging facts that are not deleted and whose resource maps to the warehouse.

    ``resource_id`` becomes the warehouse id; type and unit come from the source
    resource. Both lookups are fixed-size catalogs and are broadcast.
    """
    rmap = F.broadcast(resource_map.select(F.col("resource_id").alias("_src"), "warehouse_resource_id"))
    rattr = F.broadcast(resources.select(F.col("resource_id").alias("_src"), "resource_type_id",
                                         F.col("unit_type_id").alias("resource_unit_type_id")))
    live = staging.where((F.col("request_is_deleted") == 0) & (F.col("action_is_deleted") == 0))
    return (live.withColumnRenamed("resource_id", "_src")
            .join(rmap, "_src").join(rattr, "_src", "left")
            .withColumn("resource_id", F.col("warehouse_resource_id"))
            .drop("_src", "warehouse_resource_id"))


def _measures():
    return [
        F.count_distinct("request_id").alias("request_count"),
        F.count_distinct("action_id").alias("action_count"),
        F.count("*").alias("resource_action_count"),
        F.sum("requested").alias("total_requested"),
        F.sum("awarded").alias("total_awarded"),
        F.sum("recommended").alias("total_recommended"),
    ]


def aggregate_by_day(facts: DataFrame) -> DataFrame:
    """Day x eleven keys -> measures and the sorted ids of the contributing facts."""
    out = facts.groupBy("day_id", *GROUP_KEYS).agg(
        *_measures(), F.array_sort(F.collect_set("action_resource_id")).alias("action_resource_ids"))
    return out.select("day_id", F.floor(F.col("day_id") / 100000).cast("int").alias("year"),
                      *GROUP_KEYS, *MEASURES, "action_resource_ids")


def aggregate_by_period(facts: DataFrame, units=("month", "quarter", "year")) -> DataFrame:
    """Month, quarter and year aggregates from one scan of the facts.

    Distinct counts are computed per period group from the facts themselves;
    they do not add up from days.
    """
    d = date_of_day_id(F.col("day_id"))
    tagged = facts.withColumn("_p", F.explode(F.array(*[
        F.struct(F.lit(u).alias("unit"), period_id(d, u).alias("period_id")) for u in units])))
    out = tagged.groupBy(F.col("_p.unit").alias("unit"), F.col("_p.period_id").alias("period_id"),
                         *GROUP_KEYS).agg(*_measures())
    return out.select("unit", "period_id", F.floor(F.col("period_id") / 100000).cast("int").alias("year"),
                      *GROUP_KEYS, *MEASURES)


def aggregate_lineage(day_aggregate: DataFrame) -> DataFrame:
    """A row per (day aggregate, contributing fact); the aggregate's id is its smallest fact id."""
    return day_aggregate.select(F.array_min("action_resource_ids").alias("agg_id"),
                                F.explode("action_resource_ids").alias("action_resource_id"))


def period_totals(aggregate: DataFrame, unit: str, period_col: str) -> DataFrame:
    """Summary of one period table: groups and summed measures per period."""
    return aggregate.groupBy(F.col(period_col).alias("period_id")).agg(
        F.count("*").alias("groups"),
        F.sum("resource_action_count").alias("resource_action_count"),
        F.sum("total_requested").alias("total_requested"),
        F.sum("total_awarded").alias("total_awarded"),
        F.sum("total_recommended").alias("total_recommended"),
    ).select(F.lit(unit).alias("unit"), "*")


def refresh_aggregates(current: DataFrame, before: DataFrame, after: DataFrame, unit: str,
                       modified_from, modified_to, resource_map: DataFrame, resources: DataFrame,
                       include_resources=None, exclude_resources=None) -> DataFrame:
    """Recompute only the periods holding facts modified in an inclusive time range.

    ``before`` and ``after`` are staging snapshots (``after`` carries
    ``last_modified``). A changed fact dirties the period it sat in before and
    the one it sits in now. Dirty periods are recomputed whole from ``after``;
    clean periods are kept from ``current``; a period emptied by deletes vanishes.
    ``include_resources``/``exclude_resources`` optionally restrict the refresh
    to some source resource ids.
    """
    changed = after.where(F.col("last_modified").between(modified_from, modified_to))
    if include_resources is not None:
        changed = changed.where(F.col("resource_id").isin(list(include_resources)))
    if exclude_resources is not None:
        changed = changed.where(~F.col("resource_id").isin(list(exclude_resources)))
    ids = changed.select("action_resource_id")
    old = before.join(ids, "action_resource_id", "left_semi")
    dirty = (changed.select("day_id").unionByName(old.select("day_id"))
             .select(period_id(date_of_day_id(F.col("day_id")), unit).alias("period_id")).distinct())
    dirty = F.broadcast(dirty)  # bounded by the number of calendar periods
    pid = period_id(date_of_day_id(F.col("day_id")), unit)
    fresh_facts = live_mapped_facts(after, resource_map, resources)
    fresh_facts = fresh_facts.join(dirty, pid == dirty["period_id"], "left_semi")
    recomputed = aggregate_by_period(fresh_facts, units=(unit,)).drop("unit", "year")
    kept = current.join(dirty, "period_id", "left_anti")
    return kept.select(*recomputed.columns).unionByName(recomputed)
