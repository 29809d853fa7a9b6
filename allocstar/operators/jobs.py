"""Job facts from the normalised feeds, and the jobs realm built on them.

``job_facts`` types every feed's records into one schema and removes repeats
with a single ``groupBy`` on ``(resource, job_id, submit)`` whose map-side
partial aggregation keeps the one shuffle small; no job row is shuffled before
that. Usage is split over calendar periods with ``explode(sequence(...))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allocstar.functions.dates import epoch_seconds_wall_clock, month_id, parse_wall_clock, period_id
from allocstar.functions.text import get_field, split_plain
from allocstar.operators.feeds import SHORT, UNDECODABLE, with_computed
from allocstar.operators.ordering import with_group_position
from allocstar.operators.realm import with_members

JOB_COLUMNS = ["resource", "job_id", "submit", "start", "end", "account", "user", "queue", "state", "nodes",
               "cores", "gpus", "wall_seconds", "wait_seconds"]
# What stored job facts hold besides.
MORE_COLUMNS = ("qos", "node_list")


def gpus_from_tres(alloc: Column, req: Column) -> Column:
    """N of ``gres/gpu=N`` in the allocated TRES, else in the requested TRES, else 0."""
    pat = r"gres/gpu=(\d+)"
    a = F.regexp_extract(F.coalesce(alloc, F.lit("")), pat, 1)
    r = F.regexp_extract(F.coalesce(req, F.lit("")), pat, 1)
    return F.coalesce(F.when(a != "", a.try_cast("bigint")), F.when(r != "", r.try_cast("bigint")),
                      F.lit(0).cast("bigint"))


def typed_from_fields(df: DataFrame, fields: Column, seq: Column, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed job rows from canonical 26-field records."""
    f = lambda i: get_field(fields, i)
    return df.select(
        "resource", f(1).alias("job_id"), parse_wall_clock(f(10)).alias("submit"),
        parse_wall_clock(f(12)).alias("start"), parse_wall_clock(f(13)).alias("end"),
        F.lower(f(5)).alias("account"), f(8).alias("user"), f(3).alias("queue"), f(16).alias("state"),
        f(17).try_cast("bigint").alias("nodes"), f(18).try_cast("bigint").alias("cores"),
        gpus_from_tres(f(22), f(21)).alias("gpus"), f(4).alias("qos"), f(24).alias("node_list"),
        "file_date", "source_file", seq.alias("seq"), *carried)


def typed_from_lines(feed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    return typed_from_fields(feed, split_plain("line"), F.col("line_no").cast("bigint"), carried)


def typed_from_records(feed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    return typed_from_fields(feed, F.col("fields"), F.col("line_no").cast("bigint"), carried)


def node_count(nodes: Column) -> Column:
    """Number of node names in a Slurm host list such as ``a[001-003,007],b12``."""
    items = F.split(nodes, r",(?![^\[]*\])", -1)

    def range_size(r: Column) -> Column:
        lo, hi = F.split_part(r, F.lit("-"), F.lit(1)), F.split_part(r, F.lit("-"), F.lit(2))
        return F.when(r.contains("-"), hi.try_cast("bigint") - lo.try_cast("bigint") + 1).otherwise(F.lit(1).cast("bigint"))

    def item_size(item: Column) -> Column:
        groups = F.regexp_extract_all(item, F.lit(r"\[([^\]]*)\]"), 1)
        per_group = F.transform(groups, lambda g: F.aggregate(F.split(g, ","), F.lit(0).cast("bigint"),
                                                              lambda acc, r: acc + range_size(r)))
        return F.when(item == "", F.lit(0).cast("bigint")).otherwise(
            F.aggregate(per_group, F.lit(1).cast("bigint"), lambda acc, n: acc * n))

    total = F.aggregate(F.transform(items, item_size), F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return F.when(nodes.isNull(), F.lit(None).cast("bigint")).otherwise(total)


def typed_from_json(feed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed job rows from JSON job texts: epoch times as UTC wall clock, allocated TRES."""
    feed = with_computed(feed, _v=F.parse_json(F.col("job")))
    get = lambda path, t: F.try_variant_get(F.col("_v"), path, t)
    feed = with_computed(feed, _nodes=get("$.nodes", "string"),
                         _tres=get("$.tres.allocated", "array<struct<type:string,name:string,count:bigint>>"))
    tres, nodes = F.col("_tres"), F.col("_nodes")
    cpu = F.filter(tres, lambda x: x["type"] == "cpu")
    gpu = F.filter(tres, lambda x: (x["type"] == "gres") & (x["name"] == "gpu"))
    return feed.select(
        "resource", get("$.job_id", "string").alias("job_id"),
        epoch_seconds_wall_clock(get("$.time.submission", "bigint")).alias("submit"),
        epoch_seconds_wall_clock(get("$.time.start", "bigint")).alias("start"),
        epoch_seconds_wall_clock(get("$.time.end", "bigint")).alias("end"),
        F.lower(get("$.account", "string")).alias("account"), get("$.user", "string").alias("user"),
        get("$.partition", "string").alias("queue"),
        F.array_join(get("$.state.current", "array<string>"), ",").alias("state"),
        node_count(nodes).alias("nodes"),
        F.get(cpu, 0)["count"].alias("cores"),
        F.coalesce(F.get(gpu, 0)["count"], F.lit(0).cast("bigint")).alias("gpus"),
        get("$.qos", "string").alias("qos"), nodes.alias("node_list"),
        "file_date", "source_file", F.col("position").cast("bigint").alias("seq"), *carried)


def typed_feed(feed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Type one normalised feed, whatever its shape (lines, fields or JSON jobs); ``carried`` columns stay as they are."""
    if "job" in feed.columns:
        return typed_from_json(feed, carried)
    if "fields" in feed.columns:
        return typed_from_records(feed, carried)
    return typed_from_lines(feed, carried)


def union_job_feeds(feeds: list[DataFrame]) -> DataFrame:
    """All typed feeds as one table (a narrow union)."""
    typed = [typed_feed(f) for f in feeds]
    out = typed[0]
    for t in typed[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


# What decides between copies of a job: the later file date, then the later line or position.
COPY_ORDER = ["file_date", "seq", "source_file"]


def latest_copies(typed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The copy of each (resource, job_id, submit) that comes last in ``COPY_ORDER``, in the shape of its input.

    Copies may be reduced in any order and any number of times. Job ids come first among the
    keys, since rows are sorted by them and ids differ in their first characters.
    """
    payload = ["start", "end", "account", "user", "queue", "state", "nodes", "cores", "gpus", *more]
    best = typed.groupBy("job_id", "submit", "resource").agg(F.max(F.struct(*COPY_ORDER, *payload)).alias("_b"))
    return best.select("resource", "job_id", "submit", "_b.*")


def job_facts(typed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per (resource, job_id, submit): the copy from the latest-dated file wins,
    then the later line or position. Adds wall and wait seconds; ``more`` names further
    columns to keep."""
    return with_durations(latest_copies(typed, more)).select(*JOB_COLUMNS, *more)


#: What the ledger calls a feed's reasons; other reasons keep their names.
LEDGER_NAMES = {SHORT: "too short", UNDECODABLE: "unreadable"}


def record_outcomes(traced: DataFrame) -> DataFrame:
    """Each record of a traced feed with its reason and what decides between copies of its job."""
    return typed_feed(traced, ("feed", "reason")).select("feed", "reason", "resource", "job_id", "submit", *COPY_ORDER)


def ingest_ledger(records: DataFrame) -> DataFrame:
    """How many records of each file were loaded, repeated another copy or were left out, and why.

    A job counts as loaded in the file whose copy the job facts keep. Counting the kept copies
    and all copies of a file apart leaves one row a job in the only large shuffle.
    """
    jobs = F.col("reason").isNull()
    files = records.groupBy("feed", "source_file", "reason").agg(F.count("*").alias("delivered"))
    kept = (records.where(jobs).groupBy("resource", "job_id", "submit").agg(F.max(F.struct(*COPY_ORDER, "feed")).alias("copy"))
            .groupBy("copy.feed", "copy.source_file").agg(F.count("*").alias("loaded")))
    names = F.create_map(*[F.lit(x) for pair in LEDGER_NAMES.items() for x in pair])
    left_out = files.where(~jobs).select("feed", "source_file", F.coalesce(F.try_element_at(names, "reason"), "reason").alias("outcome"),
                                         F.col("delivered").alias("records"))
    loaded = F.coalesce("loaded", F.lit(0))
    split = files.where(jobs).join(kept, ["feed", "source_file"], "left").select(
        "feed", "source_file", F.explode(F.create_map(F.lit("loaded"), loaded, F.lit("repeat"), F.col("delivered") - loaded))
        .alias("outcome", "records"))
    return left_out.unionByName(split.where("records > 0"))


def with_durations(jobs: DataFrame) -> DataFrame:
    """Add wall and wait seconds."""
    return (jobs.withColumn("wall_seconds", F.timestamp_diff("SECOND", "start", "end"))
            .withColumn("wait_seconds", F.timestamp_diff("SECOND", "submit", "start")))


def backfill_gpu_count(facts: DataFrame, queues=("rtx", "rtx-dev"), per_node: int = 4,
                       staged_max_id: DataFrame | int = 0) -> DataFrame:
    """GPUs = nodes x ``per_node`` on the given queues for job ids above the highest staged id.

    ``staged_max_id`` is a number or a one-row DataFrame ``(max_id)``; only the
    feed passed in is affected.
    """
    jid = F.col("job_id").try_cast("bigint")
    if isinstance(staged_max_id, DataFrame):
        # a scalar subquery: one value, evaluated once
        hw = staged_max_id.select(F.coalesce(F.max("max_id"), F.lit(0)).cast("bigint")).scalar()
    else:
        hw = F.lit(staged_max_id).cast("bigint")
    rule = F.col("queue").isin(*queues) & (jid > hw)
    return facts.withColumn("gpus", F.when(rule, F.col("nodes") * per_node).otherwise(F.col("gpus")))


# ------------------------------------------------------------------ usage over periods

def _split_periods(facts: DataFrame, unit: str) -> DataFrame:
    """One row per job and calendar period it overlaps, with the overlap in seconds."""
    ok = facts.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > F.col("start")))
    step = {"quarter": "3 months"}.get(unit, f"1 {unit}")
    first = F.date_trunc(unit, "start").cast("timestamp_ntz")
    last = F.date_trunc(unit, F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))).cast("timestamp_ntz")
    periods = ok.withColumn("_p", F.explode(F.sequence(first, last, F.expr(f"interval {step}"))))
    nxt = F.timestamp_add(unit.upper(), F.lit(1), F.col("_p"))
    overlap = F.timestamp_diff("MICROSECOND", F.greatest("start", "_p"), F.least("end", nxt)) / 1e6
    return periods.withColumn("overlap_seconds", overlap)


def within_days(facts: DataFrame, first_day: str | None, last_day: str | None) -> DataFrame:
    """Jobs cut to the part that ran within an inclusive range of days; jobs without a start or end go."""
    facts = facts.where(F.col("start").isNotNull() & F.col("end").isNotNull())  # greatest and least would skip a null
    if first_day is not None:
        facts = facts.withColumn("start", F.greatest("start", F.lit(first_day).cast("timestamp_ntz")))
    if last_day is not None:
        after = F.timestamp_add("DAY", F.lit(1), F.lit(last_day).cast("timestamp_ntz"))
        facts = facts.withColumn("end", F.least("end", after))
    return facts


def usage_by_day(facts: DataFrame, *keys: str) -> DataFrame:
    """Per resource, wall-clock day and further keys: overlapping jobs, core hours and GPU hours."""
    p = _split_periods(facts, "day")
    return p.groupBy("resource", F.to_date("_p").alias("day"), *keys).agg(
        F.count("*").alias("jobs"),
        F.sum(F.col("cores") * F.col("overlap_seconds") / 3600.0).alias("core_hours"),
        F.sum(F.col("gpus") * F.col("overlap_seconds") / 3600.0).alias("gpu_hours"))


def usage_by_month(facts: DataFrame) -> DataFrame:
    """Per resource and wall-clock month: overlapping jobs, core, GPU and wall hours."""
    p = _split_periods(facts, "month")
    return p.groupBy("resource", month_id("_p").alias("month_id")).agg(
        F.count("*").alias("jobs"),
        F.sum(F.col("cores") * F.col("overlap_seconds") / 3600.0).alias("core_hours"),
        F.sum(F.col("gpus") * F.col("overlap_seconds") / 3600.0).alias("gpu_hours"),
        F.sum(F.col("overlap_seconds") / 3600.0).alias("wall_hours"))


# ------------------------------------------------------------------ buckets and statistics

# Wait-time buckets in seconds, [lo, hi); hi None is unbounded.
WAIT_BUCKETS = [(1, 0, 60), (2, 60, 600), (3, 600, 3600), (4, 3600, 18000), (5, 18000, 86400), (6, 86400, None)]


def bucket_column(value: Column, buckets, missing: int = 0) -> Column:
    """Caller-supplied ``(id, lo, hi)`` buckets as one CASE expression; null or below every
    bucket falls in ``missing``."""
    expr = None
    for bid, lo, hi in buckets:
        cond = value >= lo if hi is None else (value >= lo) & (value < hi)
        expr = F.when(cond, F.lit(bid)) if expr is None else expr.when(cond, F.lit(bid))
    return expr.otherwise(F.lit(missing)).cast("int")


def bucket_jobs(facts: DataFrame, buckets=tuple(WAIT_BUCKETS), column: str = "wait_seconds") -> DataFrame:
    b = bucket_column(F.col(column), buckets)
    return facts.groupBy("resource", b.alias("bucket_id")).agg(
        F.count("*").alias("jobs"),
        F.coalesce(F.sum(F.col("wall_seconds") / 3600.0), F.lit(0.0)).alias("wall_hours"))


def gpu_hours_by_gpu_count(facts: DataFrame) -> DataFrame:
    run = facts.where(F.col("wall_seconds") > 0)
    return run.groupBy("resource", "gpus").agg(
        F.sum(F.col("gpus") * F.col("wall_seconds") / 3600.0).alias("total_gpu_hours"), F.count("*").alias("jobs"))


def avg_processors(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Mean job core count with its standard error (sample std / sqrt(n)), each job once."""
    have = facts.where(F.col("cores").isNotNull())
    n = F.count("*")
    return have.groupBy(*keys).agg(n.alias("jobs"), F.avg("cores").alias("avg_processors"),
                                   (F.stddev_samp("cores") / F.sqrt(n)).alias("std_err"))


def science_levels(project_fields: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Per project (lower case): first field by name, its parent and grandparent science."""
    fos = F.broadcast(lookup_codes.where(F.col("kind") == "fos_type").select("code_id", "name", "parent_id"))
    first = project_fields.groupBy(F.lower("project").alias("_project")).agg(
        F.min(F.struct("field", "fos_id")).alias("_f"))
    parent = fos.select(F.col("code_id").alias("_pid"), F.col("name").alias("parent_science"),
                        F.col("parent_id").alias("_gid"))
    grand = fos.select(F.col("code_id").alias("_gid"), F.col("name").alias("top_science"))
    node = fos.select(F.col("code_id").alias("_fid"), F.col("parent_id").alias("_pid"))
    return (first.select("_project", F.col("_f.field").alias("field"), F.col("_f.fos_id").alias("_fid"))
            .join(node, "_fid", "left").join(parent, "_pid", "left").join(grand, "_gid", "left")
            .select("_project", "field", "parent_science", "top_science"))


def attach_science_levels(facts: DataFrame, levels: DataFrame) -> DataFrame:
    """Field, parent and top science of each job's project; missing levels read ``Unknown``."""
    unknown = F.lit("Unknown")
    joined = facts.join(levels, F.lower(facts["account"]) == levels["_project"], "left")
    return joined.select("resource", "job_id", "submit", *[F.coalesce(c, unknown).alias(c) for c in
                                                          ("field", "parent_science", "top_science")])


def pi_by_folded_project(project_pis: DataFrame) -> DataFrame:
    """One PI name per case-folded project number; when a number is stored in two cases
    the upper-case one (first in binary order) wins."""
    name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    best = project_pis.groupBy(F.lower("project").alias("_pproject")).agg(
        F.min(F.struct(F.col("project"), name.alias("pi"))).alias("_b"))
    return best.select("_pproject", F.col("_b.pi").alias("_pi"))


def cpu_hours_by_pi(facts: DataFrame, project_pis: DataFrame) -> DataFrame:
    """CPU hours per project PI (project matched to the job account ignoring case)."""
    pis = pi_by_folded_project(project_pis).withColumnRenamed("_pproject", "_project")
    run = facts.where(F.col("wall_seconds") > 0)
    joined = run.join(pis, F.lower(run["account"]) == pis["_project"], "left")
    return joined.groupBy(F.coalesce("_project", F.lit("unknown")).alias("project"),
                          F.coalesce("_pi", F.lit("Unknown")).alias("pi_name")).agg(
        F.sum(F.col("cores") * F.col("wall_seconds") / 3600.0).alias("total_cpu_hours"), F.count("*").alias("jobs"))


def resolve_identities(facts: DataFrame, person_map: DataFrame, project_map: DataFrame,
                       keep_all: bool = False) -> DataFrame:
    """Attach the person entry of the user and the project entry of the account that were
    current at submit time (latest creation at or before submit).

    Map entries become validity intervals with ``lead`` (windows partitioned by
    user or account over the small maps), so each job meets at most one entry in
    an equi-join with a range condition and no per-job regrouping is needed.
    """
    persons = (person_map.where(F.col("username_create_time").isNotNull())
               .withColumn("_t", F.col("username_create_time")))
    persons = persons.groupBy("username", "_t").agg(F.min(F.struct(
        F.col("first_name"), F.col("orcid"), F.col("last_name"))).alias("_p"))
    wp = Window.partitionBy("username").orderBy("_t")
    persons = persons.select(F.col("username").alias("_user"), F.col("_t").alias("_from"),
                             F.lead("_t").over(wp).alias("_to"), "_p")
    projects = (project_map.where(F.col("account_create_time").isNotNull())
                .groupBy("account", F.col("account_create_time").alias("_t"))
                .agg(F.min(F.struct("nairr_project"))["nairr_project"].alias("_np")))
    wa = Window.partitionBy("account").orderBy("_t")
    projects = projects.select(F.col("account").alias("_acct"), F.col("_t").alias("_pfrom"),
                               F.lead("_t").over(wa).alias("_pto"), "_np")
    # submit is a UTC wall clock; as an instant it is the same number of microseconds from the epoch
    sub_instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                                      F.col("submit")))
    jobs = (facts if keep_all else facts.select("resource", "job_id", "submit", "account", "user"))
    jobs = jobs.withColumn("_at", sub_instant)
    p_cond = ((jobs["user"] == persons["_user"]) & (persons["_from"] <= jobs["_at"])
              & (persons["_to"].isNull() | (jobs["_at"] < persons["_to"])))
    a_cond = ((jobs["account"] == projects["_acct"]) & (projects["_pfrom"] <= jobs["_at"])
              & (projects["_pto"].isNull() | (jobs["_at"] < projects["_pto"])))
    out = jobs.join(persons, p_cond, "left").join(projects, a_cond, "left")
    keep = facts.columns if keep_all else ["resource", "job_id", "submit"]
    return out.select(*keep, F.col("_p.first_name").alias("first_name"),
                      F.col("_p.last_name").alias("last_name"), F.col("_p.orcid").alias("orcid"),
                      F.col("_np").alias("nairr_project"))


# ------------------------------------------------------------------ jobs realm by dimension

# Caller-overridable bucket edges ([lo, hi) in the column's unit; hi None is unbounded).
JOB_SIZE_BUCKETS = [(1, 1, 2), (2, 2, 5), (3, 5, 9), (4, 9, 17), (5, 17, 33), (6, 33, 65), (7, 65, 129),
                    (8, 129, 257), (9, 257, 513), (10, 513, 1025), (11, 1025, None)]
WALL_TIME_BUCKETS = [(1, 0, 60), (2, 60, 600), (3, 600, 3600), (4, 3600, 18000), (5, 18000, 86400),
                     (6, 86400, None)]


def _norm_name(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]", ""))


def _duration(seconds: int) -> str:
    for size, unit in ((86400, "d"), (3600, "h"), (60, "min")):
        if seconds and seconds % size == 0:
            return f"{seconds // size} {unit}"
    return f"{seconds} s"


def bucket_labels(buckets, timed: bool) -> dict[str, str]:
    """Range of each bucket id for charts, such as ``1 min - 10 min`` or ``17 - 32``."""
    labels = {"0": "Unknown"}
    for bid, lo, hi in buckets:
        low, high = (_duration(lo), hi and _duration(hi)) if timed else (str(lo), hi and str(hi - 1))
        labels[str(bid)] = f"{low} or more" if hi is None else low if low == high else f"{low} - {high}"
    return labels


# Dimensions of buckets: the job column, its buckets, and whether they are durations.
BUCKET_DIMENSIONS = {"jobwaittime": ("wait_seconds", WAIT_BUCKETS, True),
                     "jobwalltime": ("wall_seconds", WALL_TIME_BUCKETS, True),
                     "jobsize": ("cores", JOB_SIZE_BUCKETS, False)}


def _member_name() -> Column:
    """Label of an aggregated member: a bucket's range, else the name that its jobs carry, else the id."""
    name = F.coalesce("name", "id")
    for dimension, (_, buckets, timed) in BUCKET_DIMENSIONS.items():
        ranges = F.create_map(*[F.lit(x) for pair in bucket_labels(buckets, timed).items() for x in pair])
        name = F.when(F.col("dimension") == dimension, F.element_at(ranges, F.col("id"))).otherwise(name)
    return name


def _resource_owners(resources: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Type and provider of each catalog resource, by name without case and punctuation."""
    orgs = F.broadcast(lookup_codes.where(F.col("kind") == "organization")
                       .select(F.col("code_id").alias("organization_id"), F.trim("name").alias("_provider")))
    types = F.broadcast(lookup_codes.where(F.col("kind") == "resource_type")
                        .select(F.col("code_id").alias("resource_type_id"), F.col("name").alias("_rtype")))
    return (resources.join(types, "resource_type_id", "left").join(orgs, "organization_id", "left")
            .groupBy(_norm_name(F.col("resource_name")).alias("_rkey"))
            .agg(F.min(F.struct("_rtype", "_provider")).alias("_r")))


def with_job_dimensions(facts: DataFrame, levels: DataFrame, project_pis: DataFrame,
                        resources: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Job facts with ``members``: the (dimension, id, name) of each of the seventeen job dimensions.

    ``facts`` hold resolved identities, ``project_pis`` one PI per upper-case project. People are
    told apart by username and map entry, PIs by person id, so namesakes stay apart.
    """
    account = F.col("account")
    df = (facts.join(levels, F.lower(account) == levels["_project"], "left")
          .join(project_pis, F.upper(account) == project_pis["pi_project"], "left")
          .join(F.broadcast(_resource_owners(resources, lookup_codes)), _norm_name(F.col("resource")) == F.col("_rkey"), "left"))
    person = F.coalesce(F.nullif(F.concat_ws(" ", "first_name", "last_name"), F.lit("")), F.col("orcid"))
    plain = {"resource": "resource", "queue": "queue", "username": "user", "qos": "qos", "nodecount": "nodes",
             "gpucount": "gpus", "fieldofscience": "field", "parentscience": "parent_science",
             "nsfdirectorate": "top_science", "resource_type": "_r._rtype", "provider": "_r._provider"}
    ids = {name: F.col(column) for name, column in plain.items()}
    ids.update({name: bucket_column(F.col(column), buckets) for name, (column, buckets, _) in BUCKET_DIMENSIONS.items()})
    ids["allocation"], ids["pi"] = F.upper(account), F.col("pi_person_id")
    ids["person"] = F.when(F.col("user").isNotNull(), F.concat_ws(": ", "user", person))
    names = {"pi": F.col("pi_name"), "person": F.coalesce(person, "user")}
    listed = [F.struct(F.lit(name).alias("dimension"), F.coalesce(key.cast("string"), F.lit("Unknown")).alias("id"),
                       names.get(name, F.lit(None).cast("string")).alias("name")) for name, key in ids.items()]
    return df.select(*facts.columns, F.array(*listed).alias("members"))


def _job_statistics(rows: DataFrame, keys: list[str], seconds: Column) -> DataFrame:
    """Statistics per member and further keys.

    Names are keys at first, so that rows are counted in a hash table and not sorted; then the few
    members that go by several names are put together, with their squared deviations from the common mean.
    """
    hours = lambda amount: F.sum(F.coalesce(F.col(amount) * seconds / 3600.0, F.lit(0.0))).alias(f"{amount}_hours")
    known = F.count("cores")
    named = rows.groupBy("m.dimension", "m.id", "m.name", *keys).agg(
        F.count("*").alias("jobs"), hours("gpus"), hours("cores"), known.alias("known"), F.avg("cores").alias("mean"),
        (F.var_pop("cores") * known).alias("deviation"))
    member = Window.partitionBy("dimension", "id", *keys)
    mean = F.when(F.count("*").over(member) == 1, F.col("mean")).otherwise(
        F.sum(F.col("mean") * F.col("known")).over(member) / F.nullif(F.sum("known").over(member), F.lit(0)))
    apart = F.col("mean") - F.col("common_mean")
    out = named.withColumn("common_mean", mean).groupBy("dimension", "id", *keys).agg(
        F.min("name").alias("name"), F.sum("jobs").alias("jobs"), F.sum("gpus_hours").alias("total_gpu_hours"),
        F.sum("cores_hours").alias("total_cpu_hours"), F.max("common_mean").alias("avg_processors"), F.sum("known").alias("known"),
        F.sum(F.col("deviation") + F.col("known") * apart * apart).alias("deviation"))
    n = F.col("known")
    std_err = F.when(n > 1, F.sqrt(F.col("deviation") / (n - 1)) / F.sqrt(n))
    return out.withColumn("std_err", std_err).withColumn("name", _member_name()).drop("known", "deviation")


def jobs_by_dimension(table: DataFrame) -> DataFrame:
    """GPU hours, CPU hours and mean processors per member of every job dimension, one shuffle."""
    rows = table.select("gpus", "cores", "wall_seconds", F.explode("members").alias("m"))
    return _job_statistics(rows, [], F.greatest("wall_seconds", F.lit(0)))


def jobs_report(table: DataFrame, first_day: str | None = None, last_day: str | None = None,
                filters: dict[str, list[str]] | None = None) -> DataFrame:
    """Job statistics per member of every job dimension over an inclusive range of days, with names and order.

    A job counts once, with the hours that it ran within the range. ``filters`` are those of
    ``with_members``. Members go by their number if they have one, then by name.
    """
    ran = within_days(with_members(table, filters), first_day, last_day).where(F.col("end") > F.col("start"))
    seconds = (F.timestamp_diff("MICROSECOND", "start", "end") / 1e6).alias("seconds")
    report = _job_statistics(ran.select("gpus", "cores", seconds, F.explode("members").alias("m")), [], F.col("seconds"))
    order = [F.col("id").try_cast("bigint").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id")]
    return with_group_position(report.withColumn("short_name", F.col("name")), "dimension", order, "order_id")


def jobs_timeseries(table: DataFrame, unit: str = "month", first_day: str | None = None,
                    last_day: str | None = None) -> DataFrame:
    """Job statistics per period and member of every job dimension.

    Jobs count in each day, month, quarter or year that they overlap, with the hours that
    they ran in it. The days of the range are inclusive.
    """
    periods = _split_periods(within_days(table, first_day, last_day), unit)
    rows = periods.select("gpus", "cores", "overlap_seconds", period_id("_p", unit).alias(f"{unit}_id"), F.explode("members").alias("m"))
    return _job_statistics(rows, [f"{unit}_id"], F.col("overlap_seconds")).select(
        "dimension", "id", "name", f"{unit}_id", "jobs", "total_gpu_hours", "total_cpu_hours", "avg_processors", "std_err")
