"""Site feeds: select dated log files, normalise each site's records, route to resources.

One ``normalize_feed(rows, profile, ...)`` serves all eleven sites; a
``FeedProfile`` holds what differs between them (file naming and rescan window,
tokenising, account rules, routing). Everything is a row-wise expression or a
join with a lookup (account maps, per-file headers) that Spark broadcasts up to
its size threshold. Feed rows then stay where they are and can be normalised in a
stream as well as in a batch.

Raw inputs are DataFrames of lines ``(feed, source_file, line_no, line)`` or of
JSON documents ``(file_id, feed, source_file, body)``; ``read_log_files`` and
``read_json_files`` produce them from real folders.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allocstar.functions.checks import fail_when
from allocstar.functions.text import get_field, split_plain, split_quoted


@dataclass(frozen=True)
class FeedResult:
    """One feed's records: normalised rows, and rejected inputs (short lines, undecodable
    files) with a ``reason``. Storing ``records`` keeps both from a single pass."""
    records: DataFrame

    @property
    def output(self) -> DataFrame:
        return self.records.where(F.col("reason").isNull()).drop("feed", "reason")

    @property
    def rejects(self) -> DataFrame:
        rejected = self.records.where(F.col("reason").isNotNull())
        line_no = F.col("line_no") if "line_no" in rejected.columns else F.lit(None)
        return rejected.select("feed", "source_file", line_no.cast("int").alias("line_no"), "reason")


@dataclass(frozen=True)
class FeedProfile:
    """What one site's feed needs. Indexes are 0-based field positions."""
    feed: str
    file_regex: str                 # groups: year, month, day
    max_age_days: int
    keep_undated: bool
    kind: str                       # "lines", "fields", "headered" or "json"
    resource: str | None = None     # fixed resource, when not routed
    quoted: bool = False
    account_index: int = 5
    account_prefix: str | None = None
    min_fields: int = 6
    map_sheet: str | None = None    # account sheet that maps site accounts to projects
    charge_chars: int | None = None  # JSON: the charge id is the first N account characters
    overflow_width: int | None = None
    inserts: tuple = ()             # (0-based index, value) pairs, applied in order
    on_corrupt: str = "skip"        # JSON: "skip" or "fail"
    keep_envelope: bool = False
    fill_user_from_group: bool = False
    account_from_filename: bool = False
    route: str | None = None        # name of a routing rule


_DATE = r"(\d{4})-(\d{1,2})-(\d{1,2})"

PROFILES: dict[str, FeedProfile] = {
    "vista": FeedProfile("vista", rf"^{_DATE}\.txt$", 365, False, "lines", resource="TACC-Vista",
                         account_prefix="nairr"),
    "frontera": FeedProfile("frontera", rf"^{_DATE}\.log$", 365, True, "lines", account_prefix="nairr",
                            route="frontera"),
    "lonestar6": FeedProfile("lonestar6", rf"^{_DATE}\.txt$", 365, True, "headered", quoted=True,
                             account_prefix="nairr", route="lonestar6"),
    "anvil": FeedProfile("anvil", r"^(\d{4})(\d{2})(\d{2})$", 600, True, "fields", quoted=True,
                         account_prefix="ai", overflow_width=26, route="anvil"),
    "bridges2": FeedProfile("bridges2", rf"^{_DATE}\.jobs$", 365, True, "fields", quoted=True,
                            account_index=4, min_fields=5, map_sheet="psc", overflow_width=24,
                            inserts=((4, "N/A"), (21, "")), route="bridges2"),
    "delta": FeedProfile("delta", rf"^{_DATE}\.json$", 10000, False, "json", map_sheet="ncsa",
                         charge_chars=4, route="delta"),
    "deltaai": FeedProfile("deltaai", rf"^{_DATE}\.json$", 365, False, "json", resource="NCSA-DeltaAI",
                           map_sheet="ncsa", charge_chars=4, keep_envelope=True),
    "neocortex": FeedProfile("neocortex", r"(\d{4})-(\d{2})-(\d{2})\.json$", 365, False, "json",
                             resource="PSC-Neocortex", map_sheet="psc", on_corrupt="fail",
                             keep_envelope=True, fill_user_from_group=True),
    "aces": FeedProfile("aces", r"(\d{4})-(\d{2})-(\d{2})\.json$", 365, False, "json", resource="TAMU-ACES",
                        map_sheet="tamu", on_corrupt="fail", keep_envelope=True, fill_user_from_group=True),
    "dgx": FeedProfile("dgx", r"(\d{4})-(\d{2})-(\d{2})\.json$", 365, False, "json", resource="NVIDIA-DGX-Cloud",
                       on_corrupt="fail", keep_envelope=True, account_from_filename=True),
    "sdsc": FeedProfile("sdsc", r"^sacct_json_[a-z_]+_(\d{4})-(\d{2})-(\d{2})\.json\.gz$", 30, False, "json",
                        resource="SDSC-Expanse", map_sheet="sdsc"),
}

# Lonestar6 queues: resource, cores per node and GPUs per job record.
LONESTAR6_QUEUES = {
    "development": ("TACC-Lonestar6", 128, 0),
    "normal": ("TACC-Lonestar6", 128, 0),
    "large": ("TACC-Lonestar6", 128, 0),
    "vm-small": ("TACC-Lonestar6", 16, 0),
    "gpu-a100": ("TACC-Lonestar6-GPU", 128, 3),
    "gpu-a100-dev": ("TACC-Lonestar6-GPU", 128, 3),
    "gpu-a100-small": ("TACC-Lonestar6-GPU", 32, 1),
    "gpu-h100": ("TACC-Lonestar6-GPU", 96, 2),
}

# What a headered file may name its fields.
HEADERED_FIELDS = ["JobID", "Account", "User", "Partition", "Submit", "Start", "End", "State", "NNodes", "ReqCPUS",
                   "Timelimit", "NodeList", "JobName"]

# Why a record is no job of its feed. Feeds report the first two; the others show only in a traced feed.
SHORT, UNDECODABLE = "too few fields", "undecodable document"
SKIPPED, HEADER, OTHER_ACCOUNT, OTHER_QUEUE = "file skipped", "header", "other account", "other queue"

# Canonical 26-field accounting layout.
CANONICAL_FIELDS = ["jobid", "jobidraw", "cluster", "partition", "qos", "account", "group", "gid", "user", "uid",
                    "submit", "eligible", "start", "end", "elapsed", "exitcode", "state", "nnodes", "ncpus",
                    "reqcpus", "reqmem", "reqtres", "alloctres", "timelimit", "nodelist", "jobname"]


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are costly to compute; the generator keeps later filters and columns from computing them again."""
    return df.select(*[F.col(c) for c in df.columns if c not in columns], F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


# ------------------------------------------------------------------ file selection

def file_date(source_file: Column, regex: str) -> Column:
    """The date a file name carries (null when the name holds none or an invalid one)."""
    y, m, d = (F.regexp_extract(source_file, regex, i) for i in (1, 2, 3))
    return F.when(y != "0000", F.concat_ws("-", y, m, d).try_cast("date"))


def _keep(rows: DataFrame, condition: Column, otherwise: str, trace: bool) -> DataFrame:
    """Drop records that fail a condition and have no ``reason`` yet; with ``trace`` they stay and get one."""
    undecided = F.col("reason").isNull()
    if trace:
        fails = undecided & ~F.coalesce(condition, F.lit(False))
        return rows.withColumn("reason", F.when(fails, otherwise).otherwise(F.col("reason")))
    return rows.where(~undecided | condition)


def select_files(rows: DataFrame, regex: str, max_age_days: int, as_of: str, keep_undated: bool,
                 trace: bool = False) -> DataFrame:
    """Keep rows of files dated no more than ``max_age_days`` before ``as_of`` (future dates
    pass); undated names are kept or skipped. ``as_of`` is a UTC wall-clock time text.
    Adds ``file_date`` and an empty ``reason``; with ``trace`` the other rows stay, with a reason."""
    fd = F.col("file_date")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", fd.cast("timestamp_ntz"), as_of_ts)
    recent = age <= F.lit(max_age_days * 86400)
    keep = F.when(fd.isNull(), F.lit(keep_undated)).otherwise(recent)
    rows = with_computed(rows, file_date=file_date(F.col("source_file"), regex)).withColumn("reason", F.lit(None).cast("string"))
    return _keep(rows, keep, SKIPPED, trace)


# ------------------------------------------------------------------ account maps

def build_account_map(sheets: DataFrame) -> DataFrame:
    """Site account -> project per sheet; the last row for a key wins, a null project maps nothing.

    Keys are text, lower-cased for the ``psc`` and ``sdsc`` sheets; projects are
    lower-cased.
    """
    folded = F.when(F.col("sheet").isin("psc", "sdsc"), F.lower("site_account")).otherwise(F.col("site_account"))
    keyed = sheets.select("sheet", folded.cast("string").alias("site_account"), "row_no",
                          F.lower("project").alias("project"))
    last = keyed.groupBy("sheet", "site_account").agg(F.max_by("project", "row_no").alias("project"))
    return last.where(F.col("project").isNotNull())


def sheet_map(account_map: DataFrame, sheet: str) -> DataFrame:
    """One sheet's lookup ``(_key, _project)``."""
    return account_map.where(F.col("sheet") == sheet).select(F.col("site_account").alias("_key"),
                                                             F.col("project").alias("_project"))


# ------------------------------------------------------------------ delimited feeds

def _insert(arr: Column, index: int, value: str) -> Column:
    """Python ``list.insert``: an index past the end appends."""
    pos = F.least(F.lit(index + 1), F.size(arr) + 1)
    return F.array_insert(arr, pos, F.lit(value))


def _repair_overflow(arr: Column, width: int) -> Column:
    """Join field ``width - 1`` and all later ones with ``!`` when the record is too wide."""
    head = F.slice(arr, 1, width - 1)
    tail = F.array_join(F.slice(arr, width, F.greatest(F.size(arr) - width + 1, F.lit(1))), "!")
    return F.when(F.size(arr) > width, F.concat(head, F.array(tail))).otherwise(arr)


def _replace(arr: Column, index: int, value: Column) -> Column:
    """The array with another value at an index, if it is that long."""
    return F.when(F.size(arr) > index, F.concat(F.slice(arr, 1, index), F.array(value), F.slice(arr, index + 2, 1 << 30))).otherwise(arr)


def _route(profile: FeedProfile, fields: Column) -> Column:
    queue = get_field(fields, 3)
    if profile.route == "frontera":
        return F.when(queue.isin("rtx", "rtx-dev"), F.lit("TACC Frontera GPU")).otherwise(F.lit("TACC Frontera"))
    if profile.route == "anvil":
        return F.when(F.lower(queue).startswith("gpu"), F.lit("Purdue-Anvil-GPU")).otherwise(F.lit("Purdue-Anvil-CPU"))
    if profile.route == "bridges2":
        # first matching queue prefix wins; other queues are dropped
        return (F.when(queue.startswith("RM"), F.lit("PSC-Bridges-2-Regular-Memory"))
                .when(queue.startswith("EM"), F.lit("PSC-Bridges-2-Extreme-Memory"))
                .when(queue.startswith("GPU"), F.lit("PSC-Bridges-2-GPU")))
    return F.lit(profile.resource)


def _normalize_delimited(rows: DataFrame, p: FeedProfile, account_map: DataFrame | None, trace: bool) -> FeedResult:
    tok = split_quoted("line") if p.quoted else split_plain("line")
    df = with_computed(rows, fields=tok)
    df = df.withColumn("reason", F.coalesce("reason", F.when(F.size("fields") < p.min_fields, SHORT)))
    account = get_field(F.col("fields"), p.account_index)
    if p.account_prefix:
        df = _keep(df, account.startswith(p.account_prefix), OTHER_ACCOUNT, trace)
    if p.map_sheet:
        df = df.join(sheet_map(account_map, p.map_sheet), account == F.col("_key"), "left")
        df = _keep(df, F.col("_key").isNotNull(), OTHER_ACCOUNT, trace)
    # every step names its array several times, so nested steps would build the inner arrays over and over
    arr = F.col("fields")
    if p.overflow_width:
        df = with_computed(df, fields=_repair_overflow(arr, p.overflow_width))
    for index, value in p.inserts:
        df = with_computed(df, fields=_insert(arr, index, value))
    if p.map_sheet:
        df = with_computed(df, fields=_replace(arr, 5, F.col("_project")))
    if p.route == "anvil":
        acct = F.concat(F.lit("NAIRR"), F.substring(get_field(arr, 5), 3, 6))
        df = with_computed(df, fields=_replace(arr, 5, acct))
    df = _keep(df.withColumn("resource", _route(p, F.col("fields"))), F.col("resource").isNotNull(), OTHER_QUEUE, trace)
    record = F.col("line") if p.kind == "lines" else F.slice("fields", 1, 26).alias("fields")
    return FeedResult(df.select(F.lit(p.feed).alias("feed"), "resource", "source_file", "line_no", record, "file_date",
                                "reason"))


# ------------------------------------------------------------------ headered feed (lonestar6)

def _normalize_headered(rows: DataFrame, p: FeedProfile, trace: bool) -> FeedResult:
    """Each file's first line names its fields; records become the canonical 26 fields.

    Without a first line no field has a name, so no record of such a file counts as the programme's.
    """
    header = with_computed(rows.where(F.col("line_no") == 1).select("source_file", "line"), names=split_quoted("line"))
    places = [(F.array_position("names", F.lit(name)).cast("int") - 1).alias(name) for name in HEADERED_FIELDS]
    headers = header.select("source_file", F.size("names").alias("_width"), F.struct(*places).alias("_places"))
    data = _keep(_keep(rows, F.col("line_no") > 1, HEADER, trace), F.col("line") != "", SHORT, trace)
    data = with_computed(data.join(headers, "source_file", "left" if trace else "inner"), fields=split_quoted("line"))

    def named(name: str) -> Column:
        return F.get(F.col("fields"), F.col("_places")[name])

    account = named("Account")
    data = data.withColumn("reason", F.coalesce("reason", F.when(F.size("fields") < F.col("_width"), SHORT)))
    data = _keep(data, account.startswith(p.account_prefix), OTHER_ACCOUNT, trace)
    queue = named("Partition")
    specs = F.create_map(*[x for q, (res, cores, gpus) in LONESTAR6_QUEUES.items()
                           for x in (F.lit(q), F.struct(F.lit(res).alias("resource"), F.lit(cores).alias("cores"),
                                                        F.lit(gpus).alias("gpus")))])
    spec = F.try_element_at(specs, queue)
    data = with_computed(data, _spec=spec)
    if trace:
        data = _keep(data, F.col("_spec").isNotNull(), OTHER_QUEUE, trace)
    else:
        data = fail_when(data, F.col("reason").isNull() & F.col("_spec").isNull(),
                         F.concat(F.lit("unknown lonestar6 queue: "), F.coalesce(queue, F.lit("<missing>"))))
    nodes = named("NNodes").try_cast("bigint")
    start_txt, end_txt = named("Start"), named("End")
    fmt = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
    start = F.when(start_txt.rlike(fmt), start_txt.try_cast("timestamp_ntz"))
    end = F.when(end_txt.rlike(fmt), end_txt.try_cast("timestamp_ntz"))
    secs = F.timestamp_diff("SECOND", start, end)
    elapsed = F.when((start_txt == "None") | secs.isNull(), F.lit("")).otherwise(
        F.concat(F.floor(secs / 60).cast("string"), F.lit(":"), F.pmod(secs, F.lit(60)).cast("string")))
    gres = F.when(F.col("_spec.gpus") > 0, F.concat(F.lit("gres/gpu="), F.col("_spec.gpus").cast("string"))) \
            .otherwise(F.lit(""))
    na, zero = F.lit("N/A"), F.lit("0")
    values = {
        "jobid": named("JobID"), "jobidraw": named("JobID"), "cluster": na, "partition": queue, "qos": na,
        "account": account, "group": na, "gid": zero, "user": named("User"), "uid": zero,
        "submit": named("Submit"), "eligible": start_txt, "start": start_txt, "end": end_txt,
        "elapsed": elapsed, "exitcode": zero, "state": named("State"), "nnodes": named("NNodes"),
        "ncpus": (nodes * F.col("_spec.cores")).cast("string"), "reqcpus": named("ReqCPUS"), "reqmem": zero,
        "reqtres": gres, "alloctres": gres, "timelimit": named("Timelimit"), "nodelist": named("NodeList"),
        "jobname": named("JobName"),
    }
    fields = F.array(*[F.coalesce(values[f].cast("string"), F.lit("")) for f in CANONICAL_FIELDS])
    return FeedResult(data.select(F.lit(p.feed).alias("feed"), F.col("_spec.resource").alias("resource"), "source_file",
                                  "line_no", fields.alias("fields"), "file_date", "reason"))


# ------------------------------------------------------------------ JSON feeds

def parse_documents(rows: DataFrame) -> DataFrame:
    """Each file's ``jobs`` as raw JSON texts; null when the body is no object with a jobs array."""
    return rows.withColumn("_jobs", F.from_json("body", "struct<jobs: array<string>>")["jobs"])


def _normalize_json(rows: DataFrame, p: FeedProfile, account_map: DataFrame | None, trace: bool) -> FeedResult:
    docs = parse_documents(rows)
    bad = F.col("_jobs").isNull()
    if p.on_corrupt == "fail" and not trace:
        docs = fail_when(docs, bad, F.concat(F.lit("undecodable JSON job file: "), F.col("source_file")))
    docs = docs.withColumn("reason", F.coalesce("reason", F.when(bad, UNDECODABLE)))
    rejected = F.col("reason").isNotNull()
    # a document that is left out stays one record
    jobs = docs.select("file_id", "source_file", "file_date", "reason",
                       F.posexplode_outer(F.when(~rejected, F.col("_jobs"))).alias("position", "_text"))
    jobs = jobs.where(rejected | F.col("position").isNotNull())
    jobs = with_computed(jobs, _m=F.expr("try_variant_get(parse_json(_text), '$', 'map<string,variant>')"))
    account = F.expr("cast(_m['account'] as string)")
    edits: dict[str, Column] = {}
    if p.account_from_filename:
        edits["account"] = F.split_part(F.col("source_file"), F.lit("."), F.lit(3))
    if p.map_sheet:
        key = F.substring(account, 1, p.charge_chars) if p.charge_chars else account
        jobs = jobs.join(sheet_map(account_map, p.map_sheet), key == F.col("_key"), "left")
        jobs = _keep(jobs, F.col("_key").isNotNull(), OTHER_ACCOUNT, trace)
        edits["account"] = F.col("_project")
    resource = F.substring(account, 6, 1 << 30) if p.route == "delta" else F.lit(p.resource)
    jobs = jobs.withColumn("resource", resource)
    if p.fill_user_from_group:
        user = F.col("_m")["user"]
        missing = user.isNull() | F.expr("is_variant_null(_m['user'])")
        edits["user"] = F.when(missing, F.coalesce(F.col("_m")["group"], F.parse_json(F.lit("null")))).otherwise(user)
    m = F.col("_m")
    if edits:
        names = list(edits)
        kept = F.map_filter(m, lambda k, v: ~k.isin(*names))
        new = F.create_map(*[x for n in names for x in (F.lit(n), edits[n] if n == "user"
                                                        else edits[n].cast("variant"))])
        m = F.map_concat(kept, new)
    return FeedResult(jobs.select(F.lit(p.feed).alias("feed"), "resource", "file_id", "source_file",
                                  F.col("position").cast("int"), F.to_json(m).alias("job"), "file_date", "reason"))


# ------------------------------------------------------------------ entry point

def normalize_feed(rows: DataFrame, profile: FeedProfile, as_of: str, account_map: DataFrame | None = None,
                   feed_filter: bool = True, trace: bool = False) -> FeedResult:
    """Normalise one site's raw rows by its profile.

    ``rows`` are log lines or JSON documents (``feed`` column optional when
    ``feed_filter`` is False). ``as_of`` is the UTC wall-clock run time, e.g.
    ``"2025-07-01 00:00:00"``. Returns the feed rows (with
    ``file_date``) and the rejects. With ``trace`` every delivered record stays among the
    ``records``, with the reason why it is no job of the feed, and unreadable documents and
    unknown queues don't fail the run.
    """
    if feed_filter and "feed" in rows.columns:
        rows = rows.where(F.col("feed") == profile.feed)
    rows = select_files(rows, profile.file_regex, profile.max_age_days, as_of, profile.keep_undated, trace)
    if profile.kind == "json":
        return _normalize_json(rows, profile, account_map, trace)
    if profile.kind == "headered":
        return _normalize_headered(rows, profile, trace)
    return _normalize_delimited(rows, profile, account_map, trace)


def _readable(text) -> Column:
    """Text without the bytes that are no valid UTF-8."""
    return F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))


def read_log_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Raw delimited log files of a folder as ``(feed, source_file, line_no, line)``.

    Large files are read in blocks by many tasks. A first pass counts the lines of each
    block, so that line numbers run through the file. Empty lines are counted but left
    out, and bytes that are no valid UTF-8 are dropped.
    """
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.rtrim(_readable("value"), F.lit("\r")).alias("line"))
    blocks = lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.where(F.col("line") != "").join(blocks, ["path", "block"]).select(
        F.lit(feed).alias("feed"), "source_file",
        (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_json_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Raw JSON job files (plain or gzip, by extension) as ``(file_id, feed, source_file, body)``.

    Bytes that are no valid UTF-8 are dropped.
    """
    files = spark.read.text(folder, wholetext=True)
    return files.select(F.xxhash64(F.col("_metadata.file_path")).alias("file_id"), F.lit(feed).alias("feed"),
                        F.col("_metadata.file_name").alias("source_file"), _readable("value").alias("body"))
