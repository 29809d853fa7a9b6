"""The staging fact of resource actions and the joins that feed it.

Plan shape: requests are scoped and given their as-of PI with a per-row array
expression (no shuffle), actions are joined to requests once, and the largest
table -- action amounts -- is shuffled exactly once, into the join on
``action_id``. Code lists and the resource catalog are fixed-size broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allocstar.functions.checks import fail_when
from allocstar.functions.dates import DEFAULT_TZ, day_id, local_wall_clock
from allocstar.operators.dimensions import PROCESS

# An open-ended role counts as ending on this date.
OPEN_END = "timestamp'9999-01-01 00:00:00Z'"

# Amount types of the allocations source.
AMOUNT_REQUESTED, AMOUNT_AWARDED, AMOUNT_RECOMMENDED = 1, 2, 3

STAGING_COLUMNS = [
    "action_resource_id", "opportunity_id", "allocation_type_id", "request_master_id", "request_id",
    "request_type_id", "pi_person_id", "pi_organization_id", "day_id", "action_id", "action_type_id",
    "action_status_type_id", "resource_amount_type_id", "resource_id", "requested", "awarded",
    "recommended", "request_is_deleted", "action_is_deleted",
]

GROUP_KEYS = [
    "opportunity_id", "allocation_type_id", "request_master_id", "request_type_id", "pi_person_id",
    "pi_organization_id", "action_type_id", "action_status_type_id", "resource_id", "resource_type_id",
    "resource_unit_type_id",
]


def scope_to_process(df: DataFrame, process: str = PROCESS, column: str = "process_abbr") -> DataFrame:
    """Rows of one allocations process, chosen by its abbreviation."""
    return df.where(F.col(column) == process)


def process_abbreviation(lookup_codes: DataFrame, process: str | int) -> str:
    """The abbreviation of an allocations process that is given by abbreviation, id or full name."""
    given = F.lit(str(process))
    found = (lookup_codes.where((F.col("kind") == "allocations_process")
                                & ((F.col("display_name") == given) | (F.col("code_id").cast("string") == given) | (F.col("name") == given)))
             .select("display_name").first())
    if found is None:
        raise ValueError(f"unknown allocations process: {process}")
    return found[0]


def as_of_pi_column(roles: str = "roles", entry: str = "entry_date"):
    """The PI as of the request's entry: among PI roles ending at or after entry
    (open ends count as 9999-01-01), the one ending first; ties to the lowest person id.
    Evaluated per request row over its roles array, so it needs no shuffle."""
    far = F.expr(OPEN_END)
    candidates = F.filter(
        F.col(roles),
        lambda r: (r["role_type"] == "PI") & (F.coalesce(r["end_date"], far) >= F.col(entry)))
    keyed = F.transform(candidates, lambda r: F.struct(
        F.coalesce(r["end_date"], far).alias("end_key"), r["person_id"].alias("person_id")))
    return F.array_min(keyed)["person_id"]


def pi_as_of_request(requests: DataFrame, people: DataFrame) -> DataFrame:
    """Each request's principal investigator as of its entry date, with organization.

    No qualifying role gives -1 and -1; a PI without a known organization gives -1.
    """
    req = requests.select("request_id", as_of_pi_column().alias("pi_person_id"))
    org = people.select(F.col("person_id").alias("pi_person_id"), F.col("organization_id").alias("_org"))
    return (req.join(org, "pi_person_id", "left")
            .select("request_id",
                    F.coalesce("pi_person_id", F.lit(-1).cast("bigint")).alias("pi_person_id"),
                    F.when(F.col("pi_person_id").isNull(), F.lit(-1).cast("bigint"))
                     .otherwise(F.coalesce("_org", F.lit(-1).cast("bigint"))).alias("pi_organization_id")))


def _rounded(amount) -> F.Column:
    # ROUND is half-up in Spark, as the warehouse's integer amounts are.
    return F.round(amount, 0).cast("bigint")


def stage_resource_actions(amounts: DataFrame, actions: DataFrame, requests: DataFrame,
                           people: DataFrame, lookup_codes: DataFrame, process: str = PROCESS,
                           tz: str = DEFAULT_TZ, run_ts=None) -> DataFrame:
    """One typed amount per resolved action resource of the process, with as-of PI.

    Type 1 fills ``requested``, 2 ``awarded``, 3 ``recommended`` (rounded half up).
    ``day_id`` is the local entry day of the action for requests (type 1) and the
    local resolve day otherwise. Deleted requests and actions stay, flagged 1/0.
    With ``run_ts`` a ``last_modified`` column stamps the run.
    """
    opportunities = F.broadcast(
        lookup_codes.where(F.col("kind") == "opportunity")
        .select(F.col("code_id").alias("opportunity_id"), F.col("parent_id").alias("allocation_type_id")))
    req = (scope_to_process(requests, process)
           .select("request_id", "request_master_id", "opportunity_id", "request_type_id",
                   F.col("is_deleted").cast("int").alias("request_is_deleted"),
                   as_of_pi_column().alias("_pi")))
    org = people.select(F.col("person_id").alias("_pi"), F.col("organization_id").alias("_org"))
    req = (req.join(opportunities, "opportunity_id")
              .join(org, "_pi", "left")
              .withColumn("pi_person_id", F.coalesce("_pi", F.lit(-1).cast("bigint")))
              .withColumn("pi_organization_id",
                          F.when(F.col("_pi").isNull(), F.lit(-1).cast("bigint"))
                           .otherwise(F.coalesce("_org", F.lit(-1).cast("bigint"))))
              .drop("_pi", "_org"))
    act = (actions.where(F.col("date_resolved").isNotNull())
           .select("action_id", "request_id", "action_type_id", "action_status_type_id",
                   F.col("is_deleted").cast("int").alias("action_is_deleted"),
                   day_id(F.to_date(local_wall_clock("entry_date", tz))).alias("_entry_day"),
                   day_id(F.to_date(local_wall_clock("date_resolved", tz))).alias("_resolve_day")))
    act = act.join(req, "request_id")
    amt = amounts.select("action_resource_id", "action_id", "resource_id", "resource_amount_type_id",
                         "resource_amount")
    t = F.col("resource_amount_type_id")
    staged = amt.join(act, "action_id").select(
        "action_resource_id", "opportunity_id", "allocation_type_id", "request_master_id", "request_id",
        "request_type_id", "pi_person_id", "pi_organization_id",
        F.when(t == AMOUNT_REQUESTED, F.col("_entry_day")).otherwise(F.col("_resolve_day")).alias("day_id"),
        "action_id", "action_type_id", "action_status_type_id", "resource_amount_type_id", "resource_id",
        F.when(t == AMOUNT_REQUESTED, _rounded(F.col("resource_amount"))).alias("requested"),
        F.when(t == AMOUNT_AWARDED, _rounded(F.col("resource_amount"))).alias("awarded"),
        F.when(t == AMOUNT_RECOMMENDED, _rounded(F.col("resource_amount"))).alias("recommended"),
        "request_is_deleted", "action_is_deleted")
    if run_ts is not None:
        staged = staged.withColumn("last_modified", run_ts)
    return staged


def map_resources(resources: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Source resource id -> warehouse resource id and code, matching names while
    ignoring case, accents and trailing blanks. Both sides are fixed-size catalogs.
    A name matching more than one row on either side fails the run."""
    collation = "UNICODE_CI_AI_RTRIM"
    src = resources.select("resource_id", F.collate("resource_name", collation).alias("_k"))
    wh = F.broadcast(lookup_codes.where(F.col("kind") == "warehouse_resource").select(
        F.col("code_id").alias("warehouse_resource_id"), F.col("display_name").alias("code"),
        F.collate("name", collation).alias("_k")))
    joined = src.join(wh, "_k")
    counted = joined.select(
        "resource_id", "warehouse_resource_id", "code",
        F.count("*").over(Window.partitionBy("resource_id")).alias("_per_src"),
        F.count("*").over(Window.partitionBy("warehouse_resource_id")).alias("_per_wh"))
    checked = fail_when(counted, (F.col("_per_src") > 1) | (F.col("_per_wh") > 1),
                        F.concat(F.lit("ambiguous resource name match for resource "),
                                 F.col("resource_id").cast("string")))
    return checked.select("resource_id", "warehouse_resource_id", F.col("code").cast("string").alias("code"))


def action_allocation_dates(actions: DataFrame, requests: DataFrame, process: str = PROCESS,
                            tz: str = "America/New_York", date_type: str = "Approved") -> DataFrame:
    """Approved allocation begin and end dates of in-scope actions, in local time.

    Deleted and unresolved actions are included and repeated entries kept.
    """
    scoped = scope_to_process(requests, process).select("request_id")
    dates = actions.select("action_id", "request_id", F.explode("allocation_dates").alias("d"))
    dates = dates.where(F.col("d.date_type") == date_type)
    return (dates.join(scoped, "request_id", "left_semi")
            .select("action_id", "request_id",
                    local_wall_clock("d.begin_date", tz).alias("begin_date"),
                    local_wall_clock("d.end_date", tz).alias("end_date")))


def request_allocation_dates(dates: DataFrame) -> DataFrame:
    """Per request: earliest begin, latest end and the number of date rows."""
    return dates.groupBy("request_id").agg(
        F.min("begin_date").alias("begin_date"), F.max("end_date").alias("end_date"),
        F.count("*").alias("action_count"))
