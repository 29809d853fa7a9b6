"""Catalogs exported for the portal: people, projects, organizations, sciences, resources.

Per-project choices (the latest PI) are ``groupBy`` + ``min`` over an ordering
struct, so a project with many requests is reduced map-side instead of being
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allocstar.functions.checks import fail_when
from allocstar.functions.dates import utc_wall_clock
from allocstar.functions.text import slug
from allocstar.operators.dimensions import PROCESS


def _codes(lookup_codes: DataFrame, kind: str) -> DataFrame:
    return lookup_codes.where(F.col("kind") == kind)


def org_label(display_col: str = "display_name", name_col: str = "name"):
    """Organization label: trimmed abbreviation, else trimmed name."""
    return F.trim(F.coalesce(F.col(display_col), F.col(name_col)))


def science_hierarchy(lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    """Field-of-science tree of the process as (name, display name, parent name).

    ``order_id`` is the export order: roots (no or unknown parent) first, then
    parent name descending, ties by code id. Repeated names stay separate rows.
    """
    from allocstar.operators.ordering import with_position
    fos = _codes(lookup_codes, "fos_type")
    parents = F.broadcast(fos.select(F.col("code_id").alias("parent_id"), F.col("name").alias("_parent")))
    nodes = fos.where(F.col("process_abbr") == process).join(parents, "parent_id", "left")
    rows = nodes.select("code_id", "name", F.col("name").alias("display_name"), "_parent")
    ordered = with_position(rows, [F.col("_parent").desc_nulls_first(), F.col("code_id").asc()], "order_id")
    return ordered.select("name", "display_name", F.coalesce("_parent", F.lit("")).alias("parent_name"),
                          "order_id")


def science_lineage(lookup_codes: DataFrame) -> DataFrame:
    """Every field of science with its depth, root and root-to-node name path.

    Parent pointers are followed one level per round of a self-join until every
    node has reached its root; the number of rounds is the tree height. Parent
    pointers that run in a circle fail the run.
    """
    fos = _codes(lookup_codes, "fos_type").select("code_id", "name", "parent_id")
    known = fos.select(F.col("code_id").alias("_cur"))
    # a parent that is no fos code counts as absent
    start = (fos.join(F.broadcast(known), F.col("parent_id") == F.col("_cur"), "left")
             .select("code_id", F.col("_cur").alias("cur"), F.lit(0).alias("depth"),
                     F.col("name").alias("path"), F.col("code_id").alias("root_id")))
    step = F.broadcast(fos.select(F.col("code_id").alias("cur"), F.col("name").alias("_pname"),
                                  F.col("parent_id").alias("_pparent")))
    nxt_known = F.broadcast(fos.select(F.col("code_id").alias("_known")))
    state = start
    fields, rounds = fos.count(), 0
    while not state.where(F.col("cur").isNotNull()).isEmpty():
        rounds += 1
        if rounds > fields:
            raise ValueError("fields of science have parents that run in a circle")
        moved = (state.join(step, "cur", "left")
                 .join(nxt_known, F.col("_pparent") == F.col("_known"), "left")
                 .select("code_id",
                         F.when(F.col("cur").isNotNull(), F.col("_known")).alias("new_cur"),
                         F.when(F.col("cur").isNotNull(), F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
                         F.when(F.col("cur").isNotNull(), F.concat_ws(" > ", F.col("_pname"), F.col("path")))
                          .otherwise(F.col("path")).alias("path"),
                         F.coalesce(F.col("cur"), F.col("root_id")).alias("root_id"))
                 .withColumnRenamed("new_cur", "cur"))
        state = moved.checkpoint(eager=True)
    return state.select("code_id", F.col("depth").cast("int"), "root_id", "path")


def science_ancestors(lookup_codes: DataFrame) -> DataFrame:
    """Every field of science paired with itself and each field above it, at any depth.

    Each pass joins the pairs with themselves and so doubles the distance they reach.
    Parents that are no field of science count as absent.
    """
    fos = _codes(lookup_codes, "fos_type")
    known = fos.select(F.col("code_id").alias("ancestor_id"))
    pairs = (fos.select("code_id", F.col("parent_id").alias("ancestor_id")).join(F.broadcast(known), "ancestor_id", "left_semi")
             .select("code_id", "ancestor_id").union(fos.select("code_id", F.col("code_id").alias("ancestor_id"))).distinct().checkpoint())
    size = pairs.count()
    while True:
        further = pairs.withColumnRenamed("ancestor_id", "via").join(
            pairs.select(F.col("code_id").alias("via"), "ancestor_id"), "via").select("code_id", "ancestor_id").distinct().checkpoint()
        if (now := further.count()) == size:
            return pairs
        pairs, size = further, now


def project_science_fields(requests: DataFrame, lookup_codes: DataFrame, process: str = PROCESS,
                           keep_code: bool = False) -> DataFrame:
    """(project, field name) per numbered request of the process and listed field; repeats kept."""
    fos = F.broadcast(_codes(lookup_codes, "fos_type").select(F.col("code_id").alias("fos_id"),
                                                              F.col("name").alias("field")))
    req = (requests.where((F.col("process_abbr") == process) & F.col("request_number").isNotNull())
           .select(F.col("request_number").alias("project"), F.explode("fos_type_ids").alias("fos_id")))
    out = req.join(fos, "fos_id")
    return out.select("project", "field", "fos_id") if keep_code else out.select("project", "field")


def person_names(people: DataFrame, lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    """People whose organization belongs to the process, with the organization label."""
    orgs = F.broadcast(_codes(lookup_codes, "organization").where(F.col("process_abbr") == process)
                       .select(F.col("code_id").alias("organization_id"), org_label().alias("organization")))
    return people.join(orgs, "organization_id").select("person_id", "username", "first_name", "last_name",
                                                       "organization")


def _pi_roles(requests: DataFrame) -> DataFrame:
    return (requests.select("request_id", "request_number", "process_abbr", F.explode("roles").alias("r"))
            .where(F.col("r.role_type") == "PI")
            .select("request_id", "request_number", "process_abbr", F.col("r.person_id").alias("person_id"),
                    F.col("r.begin_date").alias("begin_date"), F.col("r.end_date").alias("end_date")))


def current_project_pis(requests: DataFrame, people: DataFrame, process: str = PROCESS) -> DataFrame:
    """Open-ended PIs of numbered projects, named, for the hierarchy file."""
    roles = (_pi_roles(requests.where((F.col("process_abbr") == process) & F.col("request_number").isNotNull()))
             .where(F.col("end_date").isNull()))
    named = people.where(F.col("first_name").isNotNull() | F.col("last_name").isNotNull()) \
                  .select("person_id", "first_name", "last_name")
    return (roles.join(named, "person_id")
            .select(F.lower("request_number").alias("project"), F.trim("first_name").alias("first_name"),
                    F.concat(F.trim(F.coalesce("last_name", F.lit(""))), F.lit(" (PI)")).alias("last_name"))
            .distinct())


def _latest_pi(requests: DataFrame, people: DataFrame, lookup_codes: DataFrame, process: str, project: Column) -> DataFrame:
    orgs = F.broadcast(_codes(lookup_codes, "organization").where(F.col("process_abbr") == process)
                       .select(F.col("code_id").alias("organization_id"), org_label().alias("organization")))
    who = people.join(orgs, "organization_id").select("person_id", "first_name", "last_name", "organization")
    cand = _pi_roles(requests.where(F.col("request_number").isNotNull())).join(who, "person_id")
    # smallest key wins: null begin first, then latest begin, then lowest person id
    key = F.struct(F.col("begin_date").isNotNull().alias("k1"), (-F.unix_micros("begin_date")).alias("k2"),
                   "person_id", "first_name", "last_name", "organization")
    return cand.groupBy(project.alias("project")).agg(F.min(key).alias("b"))


def latest_project_pi(requests: DataFrame, people: DataFrame, lookup_codes: DataFrame,
                      process: str = PROCESS) -> DataFrame:
    """Per project number, the PI whose role began last (null begin first, then lowest person id),
    among PIs whose organization belongs to the process."""
    best = _latest_pi(requests, people, lookup_codes, process, F.col("request_number"))
    return best.select("project", "b.first_name", "b.last_name", "b.organization")


def latest_pi_ids(requests: DataFrame, people: DataFrame, lookup_codes: DataFrame,
                  process: str = PROCESS) -> DataFrame:
    """Person id and name of each project's latest PI; numbers that differ only in case are one project."""
    best = _latest_pi(requests, people, lookup_codes, process, F.upper("request_number"))
    return best.select(F.col("project").alias("pi_project"), F.col("b.person_id").alias("pi_person_id"),
                       F.concat_ws(" ", "b.first_name", "b.last_name").alias("pi_name"))


def names_directory(person_rows: DataFrame, project_rows: DataFrame) -> DataFrame:
    """People (section 1) then projects with their latest PI (section 2), export-ordered."""
    from allocstar.operators.ordering import with_position
    people = person_rows.select(F.lit(1).alias("section"), F.col("username").alias("name_key"),
                                "first_name", "last_name", "organization")
    projects = project_rows.select(F.lit(2).alias("section"), F.col("project").alias("name_key"),
                                   "first_name", "last_name", "organization")
    both = people.unionByName(projects)
    order = [F.col("section").asc(), F.col("name_key").asc_nulls_first(), F.col("first_name").asc_nulls_first(),
             F.col("last_name").asc_nulls_first(), F.col("organization").asc_nulls_first()]
    out = with_position(both, order, "position")
    return out.select("position", F.col("section").cast("int"), "name_key", "first_name", "last_name",
                      "organization")


def organization_pairs(lookup_codes: DataFrame) -> DataFrame:
    """``(code_id, name, abbrev)`` of every organization, trimmed, abbreviation defaulting to name."""
    return _codes(lookup_codes, "organization").select(
        "code_id", "process_abbr", "is_reconciled", F.trim("name").alias("name"),
        org_label().alias("abbrev"))


def merge_organizations(existing: DataFrame, lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    """Append reconciled organizations of the process that the list lacks; existing rows untouched.

    ``existing`` is ``(position, name, abbrev)``. New pairs are distinct, compared
    null-safely on both fields, and follow in name, abbreviation order.
    """
    from allocstar.operators.ordering import with_position
    source = (organization_pairs(lookup_codes)
              .where((F.col("process_abbr") == process) & F.col("is_reconciled").eqNullSafe(F.lit(True)))
              .select("name", "abbrev").distinct())
    cur = existing.select("name", "abbrev")
    new = source.join(cur, source["name"].eqNullSafe(cur["name"]) & source["abbrev"].eqNullSafe(cur["abbrev"]),
                      "left_anti")
    both = (existing.select(F.lit(0).alias("_s"), F.col("position").alias("_p"), "name", "abbrev")
            .unionByName(new.select(F.lit(1).alias("_s"), F.lit(None).cast("bigint").alias("_p"), "name", "abbrev")))
    order = [F.col("_s").asc(), F.col("_p").asc(), F.col("name").asc_nulls_first(), F.col("abbrev").asc_nulls_first()]
    return with_position(both, order, "position").select("position", "name", "abbrev")


# Resource types of the source and the catalog type they become.
RESOURCE_TYPE_MAP = {"Compute": "HPC", "Cloud": "Cloud", "Program": "Program"}

CATALOG_COLUMNS = ["code", "resource_type", "name", "description", "resource_allocation_type", "timezone",
                   "pi_column", "organization"]


def _catalog_candidates(resources: DataFrame, lookup_codes: DataFrame, process: str) -> DataFrame:
    orgs = F.broadcast(_codes(lookup_codes, "organization")
                       .select(F.col("code_id").alias("organization_id"), org_label().alias("organization")))
    types = F.broadcast(_codes(lookup_codes, "resource_type")
                        .select(F.col("code_id").alias("resource_type_id"), F.col("name").alias("_type")))
    return (resources.where(F.array_contains("process_abbrs", process) & F.col("production_begin_date").isNotNull())
            .join(orgs, "organization_id").join(types, "resource_type_id", "left")
            .withColumn("code", slug("resource_name")))


def catalog_entry(df: DataFrame) -> DataFrame:
    """Catalog fields of resource rows (with ``code``, ``_type`` and ``organization``)."""
    mapping = F.create_map(*[x for k, v in RESOURCE_TYPE_MAP.items() for x in (F.lit(k), F.lit(v))])
    rtype = F.try_element_at(mapping, F.col("_type"))
    checked = fail_when(df, rtype.isNull(), F.concat(F.lit("unsupported resource type for "),
                                                      F.col("resource_name")))
    return checked.select("code", rtype.alias("resource_type"), F.col("resource_name").alias("name"),
                          F.coalesce("description", F.lit("")).alias("description"),
                          F.lit("CPUNode").alias("resource_allocation_type"), F.lit("EST").alias("timezone"),
                          F.lit("account_name").alias("pi_column"), "organization",
                          "production_begin_date", "production_end_date")


def new_catalog_resources(existing: DataFrame, resources: DataFrame, lookup_codes: DataFrame,
                          process: str = PROCESS) -> DataFrame:
    """Resources of the process whose code the catalog lacks; first by (begin date, name) per code."""
    cand = _catalog_candidates(resources, lookup_codes, process)
    cand = cand.join(existing.select("code"), "code", "left_anti")
    first = cand.groupBy("code").agg(
        F.min(F.struct("production_begin_date", "resource_name", "resource_id"))["resource_id"].alias("resource_id"))
    winners = cand.join(first, ["code", "resource_id"], "left_semi")
    return catalog_entry(winners)


def merge_resource_catalog(existing: DataFrame, resources: DataFrame, lookup_codes: DataFrame,
                           process: str = PROCESS) -> DataFrame:
    """Existing catalog entries plus new resources of the process; existing entries win."""
    new = new_catalog_resources(existing, resources, lookup_codes, process).select(*CATALOG_COLUMNS)
    return existing.select(*CATALOG_COLUMNS).unionByName(new)


SPEC_COLUMNS = ["code", "start_date", "end_date", "cpu_node_count", "cpu_processor_count", "cpu_ppn",
                "gpu_node_count", "gpu_processor_count", "gpu_ppn"]


def resource_specs(new_entries: DataFrame) -> DataFrame:
    """Specification entries for newly added resources: dates as UTC days, unit node counts."""
    fmt = lambda c: F.date_format(utc_wall_clock(c), "yyyy-MM-dd")
    one, zero = F.lit(1).cast("int"), F.lit(0).cast("int")
    return new_entries.select(
        "code", F.coalesce(fmt("production_begin_date"), F.lit("1970-01-01")).alias("start_date"),
        fmt("production_end_date").alias("end_date"),
        one.alias("cpu_node_count"), one.alias("cpu_processor_count"), one.alias("cpu_ppn"),
        zero.alias("gpu_node_count"), zero.alias("gpu_processor_count"), zero.alias("gpu_ppn"))


def merge_resource_specs(existing: DataFrame, resources: DataFrame, lookup_codes: DataFrame,
                         process: str = PROCESS) -> DataFrame:
    return resource_specs(new_catalog_resources(existing, resources, lookup_codes, process))


def site_resources(existing: DataFrame, resources: DataFrame, lookup_codes: DataFrame,
                   process: str = PROCESS) -> DataFrame:
    """Catalog fields and specifications of the resources that a site's own catalog lacks.

    A site also lists resources without a begin date or an organization, but no programs
    and no untyped resources. The first by begin date (none last), name and id wins a code.
    """
    types = F.broadcast(_codes(lookup_codes, "resource_type")
                        .select(F.col("code_id").alias("resource_type_id"), F.col("name").alias("_type")))
    typed = (resources.where(F.array_contains("process_abbrs", process)).join(types, "resource_type_id")
             .where(F.col("_type") != "Program").withColumn("code", slug("resource_name")))
    new = typed.join(existing.select("code"), "code", "left_anti").withColumn("organization", F.lit(None).cast("string"))
    order = F.struct(F.col("production_begin_date").isNull(), "production_begin_date", "resource_name", "resource_id")
    first = new.groupBy("code").agg(F.min_by("resource_id", order).alias("resource_id"))
    winners = new.join(first, ["code", "resource_id"], "left_semi")
    entries = catalog_entry(winners).drop("description", "organization")
    return (entries.join(winners.select("code", "description"), "code").join(resource_specs(entries), "code")
            .select(*SITE_CATALOG_COLUMNS, *SPEC_COLUMNS[1:]))


# A site's catalog names no organization.
SITE_CATALOG_COLUMNS = CATALOG_COLUMNS[:-1]


# Cloud resources whose projects get a cloud account mapping.
CLOUD_RESOURCE_NAMES = ["AWS Cloud Credits", "Azure Cloud (Research)", "Google Cloud (Research)", "IBM Cloud",
                        "NVIDIA DGX Cloud", "Jetstream2"]


def cloud_project_map(amounts: DataFrame, actions: DataFrame, requests: DataFrame, resources: DataFrame,
                      names=tuple(CLOUD_RESOURCE_NAMES), process: str = PROCESS) -> DataFrame:
    """Numbered projects with any action on the listed cloud resources, by resource slug."""
    listed = F.broadcast(resources.where(F.col("resource_name").isin(list(names))
                                         & F.col("production_begin_date").isNotNull())
                         .select("resource_id", slug("resource_name").alias("resource")))
    on_listed = amounts.select("action_id", "resource_id").join(listed, "resource_id")
    req = requests.where((F.col("process_abbr") == process) & F.col("request_number").isNotNull()) \
                  .select("request_id", "request_number")
    act = actions.select("action_id", "request_id").join(req, "request_id")
    return (on_listed.join(act, "action_id")
            .select(F.col("request_number").alias("project"), F.col("request_number").alias("account"), "resource")
            .distinct())
