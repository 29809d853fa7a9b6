"""Catalog jobs: directories, science tree, PIs, organization and resource merges, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.operators import catalog as cat
from allocstar.operators import people as ppl
from allocstar.session import work_dir
from allocstar.sources import maps
from allocstar.sources.sinks import write_feed
from allocstar.sources.tables import Tables


def science_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.science_hierarchy(Tables(spark, tables_dir).lookup_codes)


def science_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.science_lineage(Tables(spark, tables_dir).lookup_codes)


def project_science_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.project_science_fields(t.alloc_requests, t.lookup_codes)


def person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.person_names(t.alloc_people, t.lookup_codes)


def current_project_pis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.current_project_pis(t.alloc_requests, t.alloc_people)


def latest_project_pi(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.latest_project_pi(t.alloc_requests, t.alloc_people, t.lookup_codes)


def _names(t: Tables) -> DataFrame:
    return cat.names_directory(cat.person_names(t.alloc_people, t.lookup_codes),
                               cat.latest_project_pi(t.alloc_requests, t.alloc_people, t.lookup_codes))


def names_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names list, also written as headerless minimally-quoted CSV in export order."""
    out = _names(Tables(spark, tables_dir))
    path = work_dir(spark, tables_dir, "catalog", "names")
    write_feed(out.select("name_key", "first_name", "last_name", "organization", "position"),
               path, "csv", order_by=["position"], drop=["position"])
    return out


def cloud_project_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.cloud_project_map(t.alloc_amounts, t.alloc_actions, t.alloc_requests, t.alloc_resources)


def merge_organizations(spark: SparkSession, tables_dir: str, existing: DataFrame) -> DataFrame:
    """Merged organization list, written as fully quoted CSV."""
    out = cat.merge_organizations(existing, Tables(spark, tables_dir).lookup_codes)
    write_feed(out, work_dir(spark, tables_dir, "catalog", "organizations"), "csv", quote_all=True, order_by=["position"],
               drop=["position"])
    return out


def merge_resource_catalog(spark: SparkSession, tables_dir: str, existing: DataFrame) -> DataFrame:
    """Merged resource catalog, written as JSON Lines."""
    t = Tables(spark, tables_dir)
    out = cat.merge_resource_catalog(existing, t.alloc_resources, t.lookup_codes)
    write_feed(out, work_dir(spark, tables_dir, "catalog", "resources"), "json", order_by=["code"])
    return out


def merge_resource_specs(spark: SparkSession, tables_dir: str, existing: DataFrame) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.merge_resource_specs(existing, t.alloc_resources, t.lookup_codes)


def site_resource_catalog(spark: SparkSession, tables_dir: str, existing: DataFrame, existing_specs: DataFrame) -> DataFrame:
    """Extend a site's own resource catalog and specifications, written as two JSON Lines folders.

    Existing entries stay as they are in both. Returns the new entries.
    """
    t = Tables(spark, tables_dir)
    new = cat.site_resources(existing, t.alloc_resources, t.lookup_codes)
    root = work_dir(spark, tables_dir, "catalog", "site")
    for name, current, columns in (("resources", existing, cat.SITE_CATALOG_COLUMNS), ("specs", existing_specs, cat.SPEC_COLUMNS)):
        write_feed(current.unionByName(new.select(*columns), allowMissingColumns=True), f"{root}/{name}", "json", order_by=["code"])
    return new


def catalog_export(spark: SparkSession, tables_dir: str, existing_organizations: DataFrame,
                   existing_resources: DataFrame | None = None) -> DataFrame:
    """Nightly catalog export: every feed written as files; returns rows written per feed."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, tables_dir, "catalog", "export")
    names = _names(t)
    feeds = {
        "names": (names.select("name_key", "first_name", "last_name", "organization", "position"),
                  False, ["position"], ["position"]),
        "hierarchy": (cat.science_hierarchy(t.lookup_codes), False, ["order_id"], ["order_id"]),
        "fields_of_science": (cat.project_science_fields(t.alloc_requests, t.lookup_codes), False, None, None),
        "pis": (cat.current_project_pis(t.alloc_requests, t.alloc_people), False, None, None),
        "cloud_projects": (cat.cloud_project_map(t.alloc_amounts, t.alloc_actions, t.alloc_requests,
                                                 t.alloc_resources), False, None, None),
        "organizations": (cat.merge_organizations(existing_organizations, t.lookup_codes), True,
                          ["position"], ["position"]),
    }
    counts = None
    for feed, (df, quote_all, order, drop) in feeds.items():
        path = f"{root}/{feed}"
        write_feed(df, path, "csv", quote_all=quote_all, order_by=order, drop=drop)
        schema = df.drop(*(drop or [])).schema
        written = spark.read.schema(schema).option("multiLine", "true").option("escape", '"').csv(path)
        c = written.agg(F.count("*").alias("rows")).select(F.lit(feed).alias("feed"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    if existing_resources is not None:
        write_feed(cat.merge_resource_catalog(existing_resources, t.alloc_resources, t.lookup_codes),
                   f"{root}/resources", "json", order_by=["code"])
    return counts


def unify_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one person behind several usernames of the allocations source and the sites' identity maps.

    Of a username's map entries, the newest name and the newest ORCID count, as usernames may pass to others.
    """
    t = Tables(spark, tables_dir)
    organizations = t.lookup_codes.where(F.col("kind") == "organization").select(F.col("code_id").alias("organization_id"), F.col("name").alias("organization"))
    people = t.alloc_people.join(organizations, "organization_id", "left").select("username", "first_name", "last_name", "organization", "email")
    newest = lambda what, given: F.max(F.when(F.col(given).isNotNull(), F.struct("username_create_time", what.alias("value"))))["value"]
    entries = maps.person_map_from_deliveries(t.id_maps).groupBy("username").agg(
        newest(F.struct("first_name", "last_name", "organization"), "first_name").alias("named"), newest(F.col("orcid"), "orcid").alias("orcid"))
    return ppl.unify_people(people.unionByName(entries.select("username", "named.*", "orcid"), allowMissingColumns=True))
