"""Daily summaries that merge: distinct counts and percentiles of any range without reading the facts again.

Distinct counts don't add up over days, and neither do percentiles. A day therefore keeps
sketches: HyperLogLog for distinct members, KLL for the spread of values. Both merge into
the sketch of a longer range, whose error doesn't grow with the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allocstar.functions.dates import date_of_day_id, month_id

#: Log2 of the registers of a distinct count: a relative standard error of 0.6%.
COUNT_REGISTERS = 15
#: Size parameter of a percentile sketch: a rank error of about 0.2%.
QUANTILE_SIZE = 2000

#: What is counted, and the key of its members in the allocation facts.
ACTIVE_MEMBERS = {"active_pi_count": "pi_person_id", "active_project_count": "request_master_id",
                  "active_resource_count": "resource_id"}


def daily_activity(facts: DataFrame) -> DataFrame:
    """Per day, one sketch each of the PIs, projects and resources of its allocation facts."""
    return facts.groupBy(date_of_day_id(F.col("day_id")).alias("day")).agg(
        *[F.hll_sketch_agg(key, F.lit(COUNT_REGISTERS)).alias(name) for name, key in ACTIVE_MEMBERS.items()])


def _merged_counts() -> list[Column]:
    return [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double"), F.lit(0.0)).alias(name) for name in ACTIVE_MEMBERS]


def active_counts(activity: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """How many PIs, projects and resources were active in an inclusive range of days, as one row."""
    return activity.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).agg(*_merged_counts())


def active_counts_by_month_range(activity: DataFrame) -> DataFrame:
    """The same for every range of calendar months between the first and the last active day.

    Days merge into months first. Each month then joins the ranges that hold it, so the
    work depends on the number of months alone.
    """
    month = F.trunc("day", "month")
    months = activity.groupBy(month.alias("month")).agg(*[F.hll_union_agg(name).alias(name) for name in ACTIVE_MEMBERS])
    span = activity.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    calendar = lambda start, end: F.explode(F.sequence(start, end, F.expr("interval 1 month")))
    ranges = span.where("first is not null").select("last", calendar("first", "last").alias("first_month")).select(
        "first_month", calendar("first_month", "last").alias("last_month"))
    held = ranges.withColumn("month", calendar("first_month", "last_month")).join(months, "month", "left")
    return held.groupBy("first_month", "last_month").agg(*_merged_counts()).select(
        month_id("first_month").alias("first_month"), month_id("last_month").alias("last_month"), *ACTIVE_MEMBERS)


#: The times of a job whose spread is kept.
JOB_TIMES = {"wait": "wait_seconds", "run": "wall_seconds"}
QUANTILES = {"p50": 0.5, "p95": 0.95}


def daily_job_times(facts: DataFrame) -> DataFrame:
    """Per resource, queue and day of submission: jobs that waited, and sketches of their waiting and running times.

    Running times below zero don't count.
    """
    waited = facts.where(F.col("wait_seconds") >= 0)
    usable = {name: F.when(F.col(column) >= 0, F.col(column)) for name, column in JOB_TIMES.items()}
    return waited.groupBy("resource", "queue", F.to_date("submit").alias("day")).agg(
        F.count("*").alias("jobs"), *[F.count(c).alias(f"{name}_jobs") for name, c in usable.items()],
        *[F.kll_sketch_agg_bigint(c, F.lit(QUANTILE_SIZE)).alias(name) for name, c in usable.items()])


def job_time_percentiles(times: DataFrame, *keys: str | Column, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Median and 95th percentile of waiting and running times per group, over an inclusive range of days.

    ``times`` are daily summaries, ``keys`` columns of them or of their day. A percentile
    is null where no job has such a time.
    """
    if first_day is not None:
        times = times.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        times = times.where(F.col("day") <= F.lit(last_day).cast("date"))
    merged = times.groupBy(*keys).agg(F.sum("jobs").alias("jobs"), *[F.sum(f"{name}_jobs").alias(f"{name}_jobs") for name in JOB_TIMES],
                                      *[F.kll_merge_agg_bigint(name).alias(name) for name in JOB_TIMES])
    found = {f"{name}_{q}": F.when(F.col(f"{name}_jobs") > 0, F.kll_sketch_get_quantile_bigint(name, F.lit(rank))).cast("double")
             for name in JOB_TIMES for q, rank in QUANTILES.items()}
    others = [c for c in merged.columns if c not in JOB_TIMES and not c.endswith("_jobs")]
    return merged.select(*others, *[c.alias(name) for name, c in found.items()])
