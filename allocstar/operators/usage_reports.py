"""Reports on job facts and log deliveries: usage per project, peak load, missing mappings, missing logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allocstar.functions.dates import month_id
from allocstar.functions.text import code_label
from allocstar.operators.jobs import _split_periods

#: Dates in file names: year-month-day (padded or not) and yyyymmdd, with no digit beside them.
DASHED_DATE = r"(?<!\d)\d{4}-\d{1,2}-\d{1,2}(?!\d)"
PLAIN_DATE = r"(?<!\d)\d{8}(?!\d)"


def usage_by_project_month(facts: DataFrame) -> DataFrame:
    """Jobs, core hours and GPU hours per project and wall-clock month, split at month ends.

    Projects are accounts in upper case, so that they match request numbers.
    """
    hours = lambda amount: F.sum(F.coalesce(amount, F.lit(0)) * F.col("overlap_seconds") / 3600.0)
    return _split_periods(facts, "month").groupBy(F.upper("account").alias("project"), month_id("_p").alias("month_id")).agg(
        F.count("*").alias("jobs"), hours("cores").alias("core_hours"), hours("gpus").alias("gpu_hours"))


def science_subtree_usage(facts: DataFrame, project_fields: DataFrame, ancestors: DataFrame, fields: DataFrame) -> DataFrame:
    """Projects, jobs and hours of every field of science, with those of all fields below it.

    ``project_fields`` has ``project`` and ``fos_id``, ``ancestors`` pairs each field with all
    fields above it and itself, ``fields`` gives names. A job counts once for a field, however
    many of its project's fields lie below. Jobs whose project has no field count as ``Unknown``,
    with id -1. Jobs are summed up per account before anything is joined.
    """
    hours = lambda amount: F.sum(F.coalesce(amount, F.lit(0)) * F.col("wall_seconds") / 3600.0)
    accounts = facts.where(F.col("wall_seconds") > 0).groupBy(F.lower("account").alias("account")).agg(
        F.count("*").alias("jobs"), hours("cores").alias("core_hours"), hours("gpus").alias("gpu_hours"))
    above = (project_fields.select(F.lower("project").alias("account"), F.col("fos_id").alias("code_id")).distinct()
             .join(ancestors, "code_id").select("account", F.col("ancestor_id").alias("code_id")).distinct())
    used = accounts.join(above, "account", "left").groupBy(F.coalesce("code_id", F.lit(-1)).alias("code_id")).agg(
        F.count("account").alias("projects"), *[F.sum(c).alias(c) for c in ("jobs", "core_hours", "gpu_hours")])
    listed = fields.select("code_id", "name").union(
        fields.sparkSession.range(1).select(F.lit(-1).cast("bigint"), F.lit("Unknown")))
    return listed.join(used, "code_id", "left").select(
        "code_id", "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("projects", "jobs")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("core_hours", "gpu_hours")])


def resource_peak_load(facts: DataFrame) -> DataFrame:
    """The most jobs, cores and GPUs running at one moment, per resource and wall-clock month.

    Every job adds its load when it starts (or the month does) and takes it back when it
    ends. Changes at the same moment are summed first, so a job that ends when another
    starts doesn't overlap it. ``peak_cores_at`` is the first moment with the most cores.
    """
    loads = ["jobs", "cores", "gpus"]
    month_end = F.timestamp_add("MONTH", F.lit(1), F.col("_p"))
    amounts = [F.lit(1).cast("bigint"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in loads[1:]]]
    change = lambda at, sign: F.struct(at.alias("at"), *[(a * sign).alias(c) for a, c in zip(amounts, loads)])
    changes = F.array(change(F.greatest("start", "_p"), 1), change(F.col("end"), -1))
    moments = (_split_periods(facts, "month").select("resource", "_p", month_end.alias("_next"), F.explode(changes).alias("c"))
               .where(F.col("c.at") < F.col("_next")).groupBy("resource", "_p", "c.at").agg(*[F.sum(f"c.{c}").alias(c) for c in loads]))
    so_far = Window.partitionBy("resource", "_p").orderBy("at")
    running = moments.select("resource", "_p", "at", *[F.sum(c).over(so_far).alias(c) for c in loads])
    return running.groupBy("resource", month_id("_p").alias("month_id")).agg(
        *[F.max(c).alias(f"peak_{c}") for c in loads],
        F.min(F.struct((-F.col("cores")).alias("less"), "at"))["at"].alias("peak_cores_at"))


def unidentified_usage(facts: DataFrame, person_map: DataFrame, project_map: DataFrame) -> DataFrame:
    """Usernames and accounts whose jobs had no person or project entry at submit time.

    ``mapped_later`` tells that an entry exists but was created after the jobs.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    submitted = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("submit")))

    def missing(kind: str, key: str, entries: DataFrame, entry_key: str, created: str) -> DataFrame:
        first = entries.groupBy(F.col(entry_key).alias("_key")).agg(F.min(created).alias("_since"))
        hours = F.when(F.col("wall_seconds") > 0, F.col("cores") * F.col("wall_seconds") / 3600.0)
        return (facts.join(first, F.col(key) == F.col("_key"), "left")
                .where(F.col("_since").isNull() | submitted.isNull() | (F.col("_since") > submitted))
                .groupBy("resource", F.lit(kind).alias("map_kind"), F.col(key).alias("map_key"))
                .agg(F.count("*").alias("jobs"), F.coalesce(F.sum(hours), F.lit(0.0)).alias("core_hours"),
                     F.min("submit").alias("first_submit"), F.max(F.col("_since").isNotNull()).alias("mapped_later")))

    return missing("person", "user", person_map, "username", "username_create_time").unionByName(
        missing("project", "account", project_map, "account", "account_create_time"))


def _days_in_name(name: Column) -> Column:
    plain = F.transform(F.regexp_extract_all(name, F.lit(PLAIN_DATE), 0),
                        lambda d: F.concat_ws("-", d.substr(1, 4), d.substr(5, 2), d.substr(7, 2)))
    found = F.concat(F.regexp_extract_all(name, F.lit(DASHED_DATE), 0), plain)
    return F.array_distinct(F.filter(F.transform(found, lambda d: d.try_cast("date")), lambda d: d.isNotNull()))


def feed_delivery_gaps(files: DataFrame) -> DataFrame:
    """Unbroken runs of days without a log between a site's first and last delivery.

    ``files`` has ``feed`` and ``source_file``. Names without a real date, or with several
    different ones, tell nothing.
    """
    days = (files.select("feed", "source_file").distinct().select("feed", _days_in_name(F.col("source_file")).alias("found"))
            .where(F.size("found") == 1).select("feed", F.col("found")[0].alias("day")).distinct())
    following = days.select("feed", "day", F.lead("day").over(Window.partitionBy("feed").orderBy("day")).alias("next_day"))
    return following.where(F.date_diff("next_day", "day") > 1).select(
        "feed", F.date_add("day", 1).alias("first_day"), F.date_sub("next_day", 1).alias("last_day"),
        (F.date_diff("next_day", "day") - 1).cast("bigint").alias("days"))


# Job resources whose name differs from the warehouse's code for them.
WAREHOUSE_CODES = {"delta-gpu": "NCSA-Delta-GPU", "delta-cpu": "NCSA-Delta-CPU"}
# The used hours that an award in each unit pays for.
HOURS_OF_UNIT = {"GPU Hours": "gpu_hours", "SUs": "core_hours", "Core-hours": "core_hours"}


def _report_name(c: Column) -> Column:
    return F.upper(F.coalesce(code_label(c), F.lit("Unknown")))


def _award_keys() -> list[Column]:
    """Project and resource of a job, named as awards name them."""
    renamed = F.col("resource")
    for name, code in WAREHOUSE_CODES.items():
        renamed = F.when(F.col("resource") == name, F.lit(code)).otherwise(renamed)
    return [F.upper(F.coalesce("account", F.lit("Unknown"))).alias("project"), _report_name(renamed).alias("resource")]


def awards_vs_usage(actions: DataFrame, projects: DataFrame, codes: DataFrame, units: DataFrame, facts: DataFrame) -> DataFrame:
    """Awarded units and used hours per project and resource, with the share of the award that is used.

    ``actions`` are live allocation facts, ``projects`` and ``codes`` give their project numbers and
    resource codes, ``units`` the unit of each code, ``facts`` are jobs. Awards without jobs and jobs
    without awards stay, so both sides add up to their totals.
    """
    awards = (actions.where(F.col("awarded").isNotNull()).groupBy("request_master_id", "resource_id").agg(F.sum("awarded").alias("awarded"))
              .join(projects.select(F.col("id").alias("request_master_id"), "request_number"), "request_master_id", "left")
              .join(codes.select(F.col("id").alias("resource_id"), "code"), "resource_id", "left")
              .select(F.upper(F.coalesce("request_number", F.lit("Unknown"))).alias("project"),
                      _report_name(F.col("code")).alias("resource"), "awarded"))
    hours = lambda amount: F.coalesce(F.col(amount) * F.col("wall_seconds") / 3600.0, F.lit(0.0))
    used = facts.where(F.col("wall_seconds") > 0).select(*_award_keys(), hours("cores").alias("core_hours"), hours("gpus").alias("gpu_hours"))
    unit_of = units.groupBy(_report_name(F.col("code")).alias("resource")).agg(F.min("unit").alias("unit"))
    totals = awards.unionByName(used, allowMissingColumns=True).groupBy("project", "resource").agg(
        F.sum("awarded").alias("awarded"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("core_hours", "gpu_hours")])
    paid = F.lit(None).cast("double")
    for unit, column in HOURS_OF_UNIT.items():
        paid = F.when(F.col("unit") == unit, F.col(column)).otherwise(paid)
    return totals.join(unit_of, "resource", "left").select(
        "project", "resource", "unit", "awarded", "core_hours", "gpu_hours",
        F.when(F.col("awarded") != 0, paid / F.col("awarded")).alias("burn_rate"))


#: The last year for which a date of running out is worth giving.
LAST_YEAR = 2099


def award_runout(awards: DataFrame, facts: DataFrame, as_of: str, pace_days: int = 90) -> DataFrame:
    """When each award is used up: the day it was, or the day it will be at the recent pace.

    ``awards`` is the output of ``awards_vs_usage``; awards without a burn rate have no
    date. ``as_of`` is a day, at whose start the report stands. Usage is summed up per day
    first, so the running total of a busy project has a row for each day and not for each job.
    """
    today = F.lit(as_of).cast("date")
    known = awards.where(F.col("burn_rate").isNotNull() & (F.col("awarded") > 0)).select("project", "resource", "unit", "awarded")
    before = facts.where(F.col("start") < today.cast("timestamp_ntz")).withColumn("end", F.least("end", today.cast("timestamp_ntz")))
    hours = lambda amount: F.sum(F.coalesce(F.col(amount), F.lit(0)) * F.col("overlap_seconds") / 3600.0)
    daily = (_split_periods(before.where(F.col("wall_seconds") > 0), "day").groupBy(*_award_keys(), F.to_date("_p").alias("day"))
             .agg(hours("cores").alias("core_hours"), hours("gpus").alias("gpu_hours")))
    paid = F.lit(0.0)
    for unit, column in HOURS_OF_UNIT.items():
        paid = F.when(F.col("unit") == unit, F.col(column)).otherwise(paid)
    so_far = Window.partitionBy("project", "resource").orderBy("day")
    running = (daily.join(known, ["project", "resource"]).select("project", "resource", "awarded", "day", paid.alias("hours"))
               .withColumn("total", F.sum("hours").over(so_far)))
    recent = F.when(F.col("day") >= F.date_sub(today, pace_days), F.col("hours")).otherwise(0.0)
    usage = running.groupBy("project", "resource").agg(
        F.max("total").alias("used"), (F.sum(recent) / pace_days).alias("pace"),
        F.min(F.when(F.col("total") >= F.col("awarded"), F.col("day"))).alias("reached"))
    report = known.join(usage, ["project", "resource"], "left").fillna(0.0, ["used", "pace"])
    days_left = F.floor((F.col("awarded") - F.col("used")) / F.nullif("pace", F.lit(0.0)))
    forecast = F.when(days_left <= F.date_diff(F.make_date(F.lit(LAST_YEAR), F.lit(12), F.lit(31)), today), F.date_add(today, days_left.cast("int")))
    exhausted = F.col("used") >= F.col("awarded")
    return report.select(
        "project", "resource", "unit", F.col("awarded").cast("bigint").alias("awarded"), "used", "pace",
        F.when(exhausted, "exhausted").when(F.col("pace") > 0, "running").otherwise("idle").alias("status"),
        F.when(exhausted, F.col("reached")).otherwise(forecast).alias("runs_out_on"))


#: A published figure rests on so many people at least.
LEAST_PEOPLE = 5
#: Stands for all members of a column that isn't told apart.
ALL = "*"


def public_usage(facts: DataFrame, levels: DataFrame, least_people: int = LEAST_PEOPLE) -> tuple[DataFrame, DataFrame]:
    """Usage figures that may be published, and the jobs and hours left out of them.

    Jobs are grouped by resource, month, queue and top science. Groups of too few users aren't
    published; their jobs are grouped again without the queue, then without the science, then
    without the resource. ``levels`` gives the top science of each job. The jobs are first summed
    up per user, which is all that the later steps read.
    """
    hours = lambda amount: F.sum(F.coalesce(F.col(amount), F.lit(0)) * F.col("wall_seconds") / 3600.0)
    keys, measures = ["resource", "month_id", "queue", "top_science"], ["jobs", "core_hours", "gpu_hours"]
    science = levels.select("resource", "job_id", "submit", "top_science")
    same_job = facts["resource"].eqNullSafe(science["resource"]) & facts["job_id"].eqNullSafe(science["job_id"]) & facts["submit"].eqNullSafe(science["submit"])
    left = (facts.where(F.col("wall_seconds") > 0).join(science, same_job).select(facts["*"], "top_science")
            .groupBy("resource", month_id("end").alias("month_id"), F.coalesce("queue", F.lit("Unknown")).alias("queue"), "top_science", F.nullif("user", F.lit("")).alias("user"))
            .agg(F.count("*").alias("jobs"), hours("cores").alias("core_hours"), hours("gpus").alias("gpu_hours"))).checkpoint()
    published = None
    for merged in (None, "queue", "top_science", "resource"):
        if merged:
            left = left.withColumn(merged, F.lit(ALL))
        groups = left.groupBy(*keys).agg(F.count_distinct("user").alias("people"), *[F.sum(c).alias(c) for c in measures]).checkpoint()
        safe = groups.where(F.col("people") >= least_people).select(*keys, *measures)
        published = safe if published is None else published.unionByName(safe)
        left = left.join(groups.where(F.col("people") < least_people).select(*keys), keys).checkpoint()
    return published, left.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])


def usage_restatements(typed: DataFrame) -> DataFrame:
    """How each month's usage changed with the date up to which log files are known.

    ``typed`` are all copies of all jobs. Of the copies known on a date, the one from the latest
    file counts. So a copy adds its usage on its file's date, and takes it back on the date of
    the next file that has the job. Changes are whole seconds, summed up per date and month, so
    a change to and fro leaves nothing. Undated files count from the first date on.
    """
    job = ["resource", "job_id", "submit"]
    copies = typed.groupBy(*job, "file_date").agg(F.max(F.struct("seq", "source_file", "start", "end", "cores", "gpus")).alias("copy")).checkpoint()
    first_date = copies.select(F.min("file_date")).scalar()
    later = F.lead("file_date").over(Window.partitionBy(*job).orderBy("file_date"))
    dated = copies.withColumn("replaced_on", later).select(
        "resource", F.coalesce("file_date", first_date).alias("added_on"), "replaced_on", "copy.start", "copy.end", "copy.cores", "copy.gpus")
    months = _split_periods(dated.where("added_on is distinct from replaced_on"), "month")
    seconds = F.col("overlap_seconds").cast("bigint")
    amounts = {"jobs": F.lit(1).cast("bigint"), "core": F.coalesce(F.col("cores"), F.lit(0)) * seconds, "gpu": F.coalesce(F.col("gpus"), F.lit(0)) * seconds, "wall": seconds}
    change = lambda on, sign: F.struct(F.col(on).alias("known_on"), *[(a * sign).alias(name) for name, a in amounts.items()])
    changes = (months.select("resource", month_id("_p").alias("month_id"), F.explode(F.array(change("added_on", 1), change("replaced_on", -1))).alias("c"))
               .where("c.known_on is not null").groupBy("resource", "month_id", "c.known_on").agg(*[F.sum(f"c.{name}").alias(name) for name in amounts])
               .where(" or ".join(f"{name} <> 0" for name in amounts)))
    so_far = Window.partitionBy("resource", "month_id").orderBy("known_on")
    total = lambda name: F.sum(name).over(so_far)
    return changes.select("resource", "month_id", "known_on", total("jobs").alias("jobs"),
                          *[(total(name) / 3600.0).alias(f"{name}_hours") for name in ("core", "gpu", "wall")])


def work_sessions(facts: DataFrame, idle_minutes: int = 120) -> DataFrame:
    """Stretches in which a user kept jobs running, closed by an idle gap.

    A job belongs to the session if it starts at most ``idle_minutes`` after the jobs before it have ended.
    """
    ran = facts.where((F.col("wall_seconds") >= 0) & F.col("user").isNotNull())
    open_for = F.concat((F.col("wall_seconds") + idle_minutes * 60).cast("string"), F.lit(" seconds"))
    hours = lambda amount: F.sum(F.coalesce(F.col(amount), F.lit(0)) * F.col("wall_seconds") / 3600.0)
    sessions = ran.groupBy("user", F.session_window("start", open_for)).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("jobs"), F.count_distinct("resource").alias("resources"),
        hours("cores").alias("core_hours"), hours("gpus").alias("gpu_hours"))
    return sessions.drop("session_window")
