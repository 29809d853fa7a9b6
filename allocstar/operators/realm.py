"""Statistics, group-by dimensions and time series over a realm's facts.

A realm is a fact DataFrame plus named dimensions (fact key and label table).
Statistics are aggregate ``Column`` builders, so any of them can be evaluated
in total, per dimension member or per period. Grouping by many
dimensions at once unpivots the keys and runs a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allocstar.functions.dates import date_of_day_id, period_id


def active_pi_count() -> Column:
    return F.count_distinct("pi_person_id").alias("active_pi_count")


def active_project_count() -> Column:
    return F.count_distinct("request_master_id").alias("active_project_count")


def active_resource_count() -> Column:
    return F.count_distinct("resource_id").alias("active_resource_count")


def total_requested() -> Column:
    return F.coalesce(F.sum(F.coalesce("total_requested", F.lit(0))), F.lit(0)).cast("bigint").alias("total_requested")


def total_recommended() -> Column:
    return F.coalesce(F.sum(F.coalesce("total_recommended", F.lit(0))), F.lit(0)).cast("bigint").alias("total_recommended")


def total_awarded() -> Column:
    """Sum over rows with an award; null for a group without any."""
    return F.sum("total_awarded").cast("bigint").alias("total_awarded")


ACTION_STATS: dict[str, Callable[[], Column]] = {
    "active_pi_count": active_pi_count,
    "active_project_count": active_project_count,
    "active_resource_count": active_resource_count,
    "total_requested": total_requested,
    "total_recommended": total_recommended,
    "total_awarded": total_awarded,
}


@dataclass(frozen=True)
class Dimension:
    """A group-by dimension: the fact key and a label table ``(id, name[, short_name, order_key])``."""
    name: str
    key: str
    labels: DataFrame | None = None


@dataclass(frozen=True)
class Realm:
    """Facts with a day column, their dimensions and their statistics."""
    facts: DataFrame
    day_col: str
    dimensions: dict[str, Dimension]
    stats: dict[str, Callable[[], Column]] = field(default_factory=dict)


def restrict_days(facts: DataFrame, day_col: str, start_day: int | None, end_day: int | None) -> DataFrame:
    """Inclusive day-id range; pushed down to the scan when facts are stored."""
    if start_day is not None:
        facts = facts.where(F.col(day_col) >= start_day)
    if end_day is not None:
        facts = facts.where(F.col(day_col) <= end_day)
    return facts


def filter_by_dimension(facts: DataFrame, key: str, ids, dimension: DataFrame) -> DataFrame:
    """Facts whose key is among ``ids`` and exists in the dimension (``id`` column)."""
    members = dimension.select(F.col("id").alias(key)).where(F.col(key).isin(list(ids)))
    return facts.where(F.col(key).isin(list(ids))).join(members.distinct(), key, "left_semi")


def with_members(table: DataFrame, filters: dict[str, list[str]] | None) -> DataFrame:
    """Rows whose ``members`` pass all filters.

    ``filters`` lists member ids by dimension: several ids of one dimension let more rows
    through, several dimensions fewer. ``Unknown`` stands for a missing member.
    """
    for dimension, ids in (filters or {}).items():
        table = table.where(F.exists("members", lambda m: (m["dimension"] == dimension) & F.coalesce(m["id"], F.lit("Unknown")).isin(list(ids))))
    return table


def realm_aggregate(realm: Realm, stats: list[str], group_by: str | None = None,
                    start_day: int | None = None, end_day: int | None = None) -> DataFrame:
    """Statistics over an inclusive day range, in total or per dimension member with its label."""
    facts = restrict_days(realm.facts, realm.day_col, start_day, end_day)
    aggs = [realm.stats[s]() for s in stats]
    if group_by is None or group_by == "none":
        return facts.agg(*aggs)
    dim = realm.dimensions[group_by]
    out = facts.groupBy(F.col(dim.key).alias("id")).agg(*aggs)
    return attach_labels(out, dim.labels)


def realm_timeseries(realm: Realm, stats: list[str], unit: str, group_by: str | None = None,
                     start_day: int | None = None, end_day: int | None = None,
                     period_name: str | None = None) -> DataFrame:
    """Statistics per period (day, month, quarter or year); empty periods are absent."""
    facts = restrict_days(realm.facts, realm.day_col, start_day, end_day)
    pid = period_id(date_of_day_id(F.col(realm.day_col)), unit).alias(period_name or f"{unit}_id")
    aggs = [realm.stats[s]() for s in stats]
    if group_by is None or group_by == "none":
        return facts.groupBy(pid).agg(*aggs)
    dim = realm.dimensions[group_by]
    out = facts.groupBy(pid, F.col(dim.key).alias("id")).agg(*aggs)
    return attach_labels(out, dim.labels)


def attach_labels(df: DataFrame, labels: DataFrame | None, key: str = "id") -> DataFrame:
    """Left-join member labels; a key absent from its dimension reads ``Unknown``."""
    if labels is None:
        return df.withColumn("name", F.lit("Unknown"))
    lab = labels.select(F.col("id").alias(key), F.col("name").alias("_label"))
    return (df.join(lab, key, "left")
            .withColumn("name", F.coalesce("_label", F.lit("Unknown"))).drop("_label"))


def unpivot_dimensions(facts: DataFrame, dims: dict[str, Dimension], keep: list[str]) -> DataFrame:
    """One row per fact and dimension: ``(dimension, id, *keep)``; one scan for every dimension."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.key).cast("bigint").alias("id"))
        for d in dims.values()]))
    return facts.select(pairs.alias("_d"), *keep).select("_d.dimension", "_d.id", *keep)


def dimension_label_table(dims: dict[str, Dimension]) -> DataFrame | None:
    """All dimensions' labels as one ``(dimension, id, name)`` table."""
    tables = [d.labels.select(F.lit(d.name).alias("dimension"), F.col("id").cast("bigint").alias("id"),
                              F.col("name").cast("string").alias("name"))
              for d in dims.values() if d.labels is not None]
    if not tables:
        return None
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def by_every_dimension(realm: Realm, stats: list[str], start_day: int | None = None,
                       end_day: int | None = None) -> DataFrame:
    """Every statistic per member of every dimension, in one shuffle."""
    facts = restrict_days(realm.facts, realm.day_col, start_day, end_day)
    needed = sorted({c for c in facts.columns})
    long = unpivot_dimensions(facts, realm.dimensions, needed)
    out = long.groupBy("dimension", "id").agg(*[realm.stats[s]() for s in stats])
    labels = dimension_label_table(realm.dimensions)
    lab = labels.withColumnRenamed("name", "_label")
    return (out.join(lab, ["dimension", "id"], "left")
            .withColumn("name", F.coalesce("_label", F.lit("Unknown"))).drop("_label")
            .select("dimension", "id", "name", *stats))


def build_filter_lists(realm: Realm) -> DataFrame:
    """Per dimension, the members that occur in the facts, with labels."""
    keys = sorted({d.key for d in realm.dimensions.values()})
    long = unpivot_dimensions(realm.facts.select(*keys), realm.dimensions, [])
    members = long.where(F.col("id").isNotNull()).distinct()
    lab = dimension_label_table(realm.dimensions).withColumnRenamed("name", "_label")
    return (members.join(lab, ["dimension", "id"], "left")
            .withColumn("name", F.coalesce("_label", F.lit("Unknown"))).drop("_label"))


def top_groups(result: DataFrame, stat: str, limit: int, offset: int = 0, tie_key: str = "id",
               rank_name: str = "rank") -> DataFrame:
    """A page of groups by a statistic, descending, ties on ``tie_key``; a top-k report."""
    ordered = result.orderBy(F.col(stat).desc_nulls_last(), F.col(tie_key).asc())
    page = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    from pyspark.sql import Window
    # The page holds at most ``limit`` rows, so numbering it in one partition is bounded.
    w = Window.orderBy(F.col(stat).desc_nulls_last(), F.col(tie_key).asc())
    return page.withColumn(rank_name, (F.row_number().over(w) + offset).cast("int"))


def top_series(series: DataFrame, period_col: str, member_col: str, value_col: str, limit: int,
               remainder: str | None = "Other") -> DataFrame:
    """Keep the ``limit`` members with the largest whole-range totals as their own series;
    the rest are summed into one ``remainder`` series (or dropped when it is None).
    The ranking runs on per-member totals, one row per member."""
    totals = series.groupBy(member_col).agg(F.sum(value_col).alias("_total"))
    top = F.broadcast(totals.orderBy(F.col("_total").desc(), F.col(member_col).asc()).limit(limit)
                      .select(F.col(member_col).alias("_top")))
    tagged = series.join(top, F.col(member_col) == F.col("_top"), "left")
    label = F.when(F.col("_top").isNotNull(), F.col(member_col)).otherwise(F.lit(remainder))
    if remainder is None:
        tagged = tagged.where(F.col("_top").isNotNull())
    return tagged.groupBy(period_col, label.alias("series")).agg(F.sum(value_col).alias(value_col))
