"""Job ingest jobs: site feeds, job facts, usage, and the jobs realm's reports."""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.functions.dates import month_id
from allocstar.functions.text import join_fields
from allocstar.operators import catalog as cat
from allocstar.operators import feeds as fd
from allocstar.operators import jobs as jb
from allocstar.operators import nodes
from allocstar.operators import summaries as sm
from allocstar.operators import usage_reports as reports
from allocstar.operators import realm as rl
from allocstar.operators.dimensions import PROCESS
from allocstar.operators.staging import process_abbreviation
from allocstar.operators.warehouse import AllocationWarehouse
from allocstar.session import work_dir
from allocstar.sources import maps
from allocstar.sources.sinks import write_json_jobs, write_partitions, write_routed_log
from allocstar.sources.snapshots import current, publish
from allocstar.sources.tables import Tables
from allocstar.streaming.job_facts import JobFactMaintainer

# The run time of the nightly ingest the registered jobs represent (UTC wall clock).
AS_OF = "2025-07-01 00:00:00"
# sdsc delivers months late; its own feed job represents this earlier run.
SDSC_AS_OF = "2024-05-15 00:00:00"

FEED_ORDER = ["vista", "frontera", "lonestar6", "anvil", "bridges2", "delta", "deltaai", "neocortex", "aces",
              "dgx", "sdsc"]


def account_map(t: Tables) -> DataFrame:
    return fd.build_account_map(t.account_sheets)


def run_feed(t: Tables, feed: str, as_of: str = AS_OF, amap: DataFrame | None = None, trace: bool = False) -> fd.FeedResult:
    """One site's feed; ``amap`` is an account map that several feeds share, ``trace`` keeps what the feed leaves out."""
    p = fd.PROFILES[feed]
    source = t.json_logs if p.kind == "json" else t.log_lines
    if p.map_sheet and amap is None:
        amap = account_map(t)
    return fd.normalize_feed(source, p, as_of, amap, trace=trace)


def _write_site_files(t: Tables, records: list[DataFrame], root: str) -> None:
    """The normalised rows of several feeds as site files: routed logs and JSON job documents."""
    logs = [r for r in records if "job" not in r.columns]
    documents = [r for r in records if "job" in r.columns]
    if logs:
        lines = [r if "line" in r.columns else r.withColumn("line", join_fields("fields", quoted=True)) for r in logs]
        out = _union([r.select("feed", "resource", "source_file", "line_no", "line") for r in lines])
        headered = F.col("feed").isin([p.feed for p in fd.PROFILES.values() if p.kind == "headered"])
        published = F.when(headered, F.regexp_replace("source_file", r"\.txt$", ".log")).otherwise(F.col("source_file"))
        write_routed_log(out.withColumn("source_file", published), f"{root}/normalised", quoted=False, line_col="line",
                         by=("feed",))
    if documents:
        # the documents are written as plain text, whatever they arrived as
        plain = _union(documents).withColumn("source_file", F.regexp_replace("source_file", r"\.gz$", ""))
        whole = t.json_logs.where(F.col("feed").isin([p.feed for p in fd.PROFILES.values() if p.keep_envelope]))
        write_json_jobs(plain, whole, f"{root}/normalised", keep_envelope=True, by=("feed",))


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def stage_feeds(spark: SparkSession, results: dict[str, fd.FeedResult], root: str) -> list[fd.FeedResult]:
    """Write the records of all feeds as Parquet, then their rejects; return the stored records, one table for each shape.

    Feeds of one shape are written by one job, so their files are parsed side by side. Later
    steps (site files, job facts, the caller's result) read the stored tables, so each feed is
    parsed once and a lost executor does not redo it. Rejects lie in folders of their own, so
    no step reads records that it doesn't use.
    """
    stored = []
    for shape in ("line", "fields", "job"):
        group = [r.records for r in results.values() if shape in r.records.columns]
        if group:
            path = f"{root}/parsed/{shape}"
            write_partitions(_union(group), path, "feed", "reason")
            stored.append(fd.FeedResult(spark.read.schema(group[0].schema).parquet(path)))
    _union([r.rejects for r in stored]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("feed").parquet(f"{root}/rejects")
    return stored


def _accepted(result: fd.FeedResult) -> DataFrame:
    return result.records.where(F.col("reason").isNull())


def _feed_query(spark: SparkSession, tables_dir: str, feed: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "feeds", feed)
    (stored,) = stage_feeds(spark, {feed: run_feed(t, feed, as_of)}, root)
    _write_site_files(t, [_accepted(stored)], root)
    return stored.output.drop("file_date")


def feed_vista(spark, tables_dir):
    return _feed_query(spark, tables_dir, "vista")


def feed_frontera(spark, tables_dir):
    return _feed_query(spark, tables_dir, "frontera")


def feed_lonestar6(spark, tables_dir):
    return _feed_query(spark, tables_dir, "lonestar6")


def feed_anvil(spark, tables_dir):
    return _feed_query(spark, tables_dir, "anvil")


def feed_bridges2(spark, tables_dir):
    return _feed_query(spark, tables_dir, "bridges2")


def feed_delta(spark, tables_dir):
    return _feed_query(spark, tables_dir, "delta")


def feed_deltaai(spark, tables_dir):
    return _feed_query(spark, tables_dir, "deltaai")


def feed_neocortex(spark, tables_dir):
    return _feed_query(spark, tables_dir, "neocortex")


def feed_aces(spark, tables_dir):
    return _feed_query(spark, tables_dir, "aces")


def feed_dgx(spark, tables_dir):
    return _feed_query(spark, tables_dir, "dgx")


def feed_sdsc(spark, tables_dir):
    return _feed_query(spark, tables_dir, "sdsc", SDSC_AS_OF)


def account_map_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_map(Tables(spark, tables_dir))


def person_map_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maps.person_map_from_deliveries(Tables(spark, tables_dir).id_maps)


def project_map_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maps.project_map_from_deliveries(Tables(spark, tables_dir).id_maps)


# ------------------------------------------------------------------ job facts

def all_feeds(t: Tables, as_of: str = AS_OF, trace: bool = False) -> dict[str, fd.FeedResult]:
    amap = account_map(t)
    return {feed: run_feed(t, feed, as_of, amap, trace) for feed in FEED_ORDER}


def typed_jobs(t: Tables, as_of: str = AS_OF) -> DataFrame:
    return jb.union_job_feeds([r.output for r in all_feeds(t, as_of).values()])


def facts(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Job facts straight from the raw logs, without storing them."""
    return jb.job_facts(typed_jobs(t, as_of))


def _publish_facts(spark: SparkSession, tables_dir: str, typed: DataFrame) -> DataFrame:
    return publish(jb.job_facts(typed, jb.MORE_COLUMNS), work_dir(spark, tables_dir, "jobs", "facts"))


def job_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, de-duplicated job facts of every feed, published as the newest job fact table."""
    return _publish_facts(spark, tables_dir, typed_jobs(Tables(spark, tables_dir))).select(*jb.JOB_COLUMNS)


def stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest job fact table, with queue service and node list; built first if there is none.

    Reports read it, so they parse no logs. ``job_facts`` and the nightly ingest renew it.
    """
    newest = current(spark, work_dir(spark, tables_dir, "jobs", "facts"))
    return _publish_facts(spark, tables_dir, typed_jobs(Tables(spark, tables_dir))) if newest is None else newest


def ingest_ledger(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """What became of every log line and job record that the sites delivered.

    The logs are parsed once, into a small table of reasons and job keys that both counts read.
    """
    traced = all_feeds(Tables(spark, tables_dir), as_of, trace=True)
    outcomes = _union([jb.record_outcomes(result.records) for result in traced.values()])
    return jb.ingest_ledger(publish(outcomes, work_dir(spark, tables_dir, "jobs", "record_outcomes")))


def frontera_gpu_backfill(spark: SparkSession, tables_dir: str, staged_max_id: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    frontera = jb.job_facts(jb.typed_feed(run_feed(t, "frontera").output))
    out = jb.backfill_gpu_count(frontera, staged_max_id=staged_max_id)
    return out.select("job_id", "submit", "queue", "nodes", "gpus")


def nightly_job_ingest(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """All feeds -> rejects and normalised files per site -> job facts -> daily usage per resource.

    Each feed is parsed once, and its site files, rejects and job facts come from the
    stored rows. The facts become the newest job fact table; every other output is written
    at a fixed path with overwrite, so a rerun replaces it.
    """
    t = Tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "nightly")
    stored = stage_feeds(spark, all_feeds(t, as_of), root)
    _write_site_files(t, [_accepted(result) for result in stored], root)
    facts = _publish_facts(spark, tables_dir, jb.union_job_feeds([result.output for result in stored]))
    jb.usage_by_day(facts).write.mode("overwrite").parquet(f"{root}/usage_by_day")
    return spark.read.parquet(f"{root}/usage_by_day")


def job_fact_maintainer(spark: SparkSession, root: str, account_sheets: DataFrame, as_of: str = AS_OF) -> JobFactMaintainer:
    """What keeps job facts, daily usage and rejects under ``root`` current while log files of all sites arrive."""

    def normalise(arrived: DataFrame, folder: str) -> list[fd.FeedResult]:
        arrived_tables = SimpleNamespace(log_lines=arrived.where("line_no is not null"), json_logs=arrived.where("file_id is not null"),
                                         account_sheets=account_sheets)
        return stage_feeds(spark, all_feeds(arrived_tables, as_of), folder)

    return JobFactMaintainer(spark, root, normalise)


def job_usage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.usage_by_month(stored_facts(spark, tables_dir))


def bucket_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.bucket_jobs(stored_facts(spark, tables_dir), jb.WAIT_BUCKETS)


def _levels(t: Tables) -> DataFrame:
    return jb.science_levels(cat.project_science_fields(t.alloc_requests, t.lookup_codes, keep_code=True),
                             t.lookup_codes)


def attach_science_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return jb.attach_science_levels(stored_facts(spark, tables_dir), _levels(t))


def gpu_hours_by_gpu_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.gpu_hours_by_gpu_count(stored_facts(spark, tables_dir))


def cpu_hours_by_pi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU hours per project and its principal investigator."""
    t = Tables(spark, tables_dir)
    return jb.cpu_hours_by_pi(stored_facts(spark, tables_dir), cat.latest_project_pi(t.alloc_requests, t.alloc_people, t.lookup_codes))


def avg_processors_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jb.avg_processors(stored_facts(spark, tables_dir), ["resource", "queue"])


def top_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten projects with the most CPU hours (a top-k report)."""
    out = rl.top_groups(cpu_hours_by_pi(spark, tables_dir), "total_cpu_hours", 10, tie_key="project")
    return out.select("rank", "project", "pi_name", "total_cpu_hours")


def top_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly core hours of the five largest resources; the rest summed as ``Other``."""
    usage = jb.usage_by_month(stored_facts(spark, tables_dir))
    return rl.top_series(usage, "month_id", "resource", "core_hours", 5, "Other")


def resolve_job_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return jb.resolve_identities(stored_facts(spark, tables_dir), maps.person_map_from_deliveries(t.id_maps),
                                 maps.project_map_from_deliveries(t.id_maps))


def _job_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored job facts with their members of every job dimension."""
    t = Tables(spark, tables_dir)
    facts = stored_facts(spark, tables_dir).drop("node_list")
    identified = jb.resolve_identities(facts, maps.person_map_from_deliveries(t.id_maps),
                                       maps.project_map_from_deliveries(t.id_maps), keep_all=True)
    return jb.with_job_dimensions(identified, _levels(t), cat.latest_pi_ids(t.alloc_requests, t.alloc_people, t.lookup_codes),
                                  t.alloc_resources, t.lookup_codes)


def jobs_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs realm's statistics by each of its seventeen dimensions."""
    return jb.jobs_by_dimension(_job_dimensions(spark, tables_dir))


def jobs_report(spark: SparkSession, tables_dir: str, first_day: str | None = None, last_day: str | None = None,
                filters: dict[str, list[str]] | None = None) -> DataFrame:
    """Job statistics per member of every job dimension for any range of days and any filters."""
    return jb.jobs_report(_job_dimensions(spark, tables_dir), first_day, last_day, filters)


def jobs_timeseries(spark: SparkSession, tables_dir: str, unit: str = "month", first_day: str | None = None,
                    last_day: str | None = None) -> DataFrame:
    """Job statistics per period (day, month, quarter or year) and member of every job dimension."""
    return jb.jobs_timeseries(_job_dimensions(spark, tables_dir), unit, first_day, last_day)


def awards_vs_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its award each project has used on each resource."""
    t = Tables(spark, tables_dir)
    wh = AllocationWarehouse(t)
    unit_names = t.lookup_codes.where(F.col("kind") == "unit_type").select(F.col("code_id").alias("unit_type_id"), F.col("name").alias("unit"))
    units = wh.resource_map.join(t.alloc_resources, "resource_id").join(unit_names, "unit_type_id").select("code", "unit")
    return reports.awards_vs_usage(wh.facts, wh.dimensions["request_masters"], wh.resource_codes, units, stored_facts(spark, tables_dir))


def award_runout(spark: SparkSession, tables_dir: str, as_of: str = AS_OF[:10]) -> DataFrame:
    """The day on which each project's award on a resource is used up, past or forecast."""
    return reports.award_runout(awards_vs_usage(spark, tables_dir), stored_facts(spark, tables_dir), as_of)


def usage_by_project_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core and GPU hours per project and month, for comparing usage with awarded units."""
    return reports.usage_by_project_month(stored_facts(spark, tables_dir))


def resource_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most jobs, cores and GPUs in use at one moment per resource and month."""
    return reports.resource_peak_load(stored_facts(spark, tables_dir))


def queue_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and worst waiting and running times per resource, queue and month, from stored daily summaries."""
    times = publish(sm.daily_job_times(stored_facts(spark, tables_dir)), work_dir(spark, tables_dir, "jobs", "daily_times"))
    return sm.job_time_percentiles(times, "resource", "queue", month_id("day").alias("month_id"))


def double_booked_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of jobs that held the same node at the same time: wrongly logged jobs, or hours that count twice."""
    held = publish(nodes.held_nodes(stored_facts(spark, tables_dir)), work_dir(spark, tables_dir, "jobs", "held_nodes"))
    return nodes.double_bookings(held)


def science_subtree_usage(spark: SparkSession, tables_dir: str, process: str | int = PROCESS) -> DataFrame:
    """Usage of every field of science with all fields below it.

    The allocations process may be given by abbreviation, id or full name.
    """
    t = Tables(spark, tables_dir)
    fields = t.lookup_codes.where(F.col("kind") == "fos_type").select("code_id", "name")
    of_projects = cat.project_science_fields(t.alloc_requests, t.lookup_codes, process_abbreviation(t.lookup_codes, process), keep_code=True)
    return reports.science_subtree_usage(stored_facts(spark, tables_dir), of_projects, cat.science_ancestors(t.lookup_codes), fields)


def unidentified_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames and accounts whose jobs lack a person or project entry, with the hours at stake."""
    return reports.unidentified_usage(stored_facts(spark, tables_dir), person_map_load(spark, tables_dir), project_map_load(spark, tables_dir))


def feed_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days for which a site delivered no job log."""
    t = Tables(spark, tables_dir)
    return reports.feed_delivery_gaps(t.log_lines.select("feed", "source_file").unionByName(t.json_logs.select("feed", "source_file")))


def _published_usage(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return reports.public_usage(stored_facts(spark, tables_dir), attach_science_levels(spark, tables_dir))


def public_usage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage figures safe to publish: no row rests on fewer than five people."""
    return _published_usage(spark, tables_dir)[0]


def unpublished_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs and hours that the public table leaves out, in one row."""
    return _published_usage(spark, tables_dir)[1]


def usage_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's usage grew or changed as later log files came in."""
    return reports.usage_restatements(typed_jobs(Tables(spark, tables_dir)))


def work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which each user kept jobs running."""
    return reports.work_sessions(stored_facts(spark, tables_dir))
