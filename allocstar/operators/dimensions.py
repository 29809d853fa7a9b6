"""Dimension tables of one allocations process.

Each builder scopes a source list to the chosen process and returns the
``(id, name, display_name)`` shape unless stated. Code lists are small and fixed;
people and projects grow with the programme and are never broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROCESS = "NAIRR"


def _codes(lookup_codes: DataFrame, kind: str) -> DataFrame:
    return lookup_codes.where(F.col("kind") == kind)


def _scoped_codes(lookup_codes: DataFrame, kind: str, process: str) -> DataFrame:
    return (_codes(lookup_codes, kind).where(F.col("process_abbr") == process)
            .select(F.col("code_id").alias("id"), "name", "display_name"))


def dim_opportunities(lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    return _scoped_codes(lookup_codes, "opportunity", process)


def dim_allocation_types(lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    return _scoped_codes(lookup_codes, "allocation_type", process)


def dim_request_types(lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    return _scoped_codes(lookup_codes, "request_type", process)


def dim_action_types(lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    return _scoped_codes(lookup_codes, "action_type", process)


def dim_action_status_types(lookup_codes: DataFrame) -> DataFrame:
    """Every action status: the one list that belongs to no process."""
    return (_codes(lookup_codes, "action_status_type")
            .select(F.col("code_id").alias("id"), "name", "display_name"))


def dim_request_masters(requests: DataFrame, process: str = PROCESS) -> DataFrame:
    """Numbered projects with requests in the process; number upper-cased, smallest on conflict."""
    return (requests.where((F.col("process_abbr") == process) & F.col("request_number").isNotNull())
            .groupBy(F.col("request_master_id").alias("id"))
            .agg(F.min(F.upper("request_number")).alias("request_number")))


def dim_organizations(lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    return (_codes(lookup_codes, "organization").where(F.col("process_abbr") == process)
            .select(F.col("code_id").alias("id"), "name", F.col("display_name").alias("abbr")))


def dim_people(people: DataFrame, process: str = PROCESS) -> DataFrame:
    """People of the process with display names and defaults for missing values."""
    first = F.coalesce("first_name", F.lit(""))
    last = F.coalesce("last_name", F.lit(""))
    return (people.where(F.col("process_abbr") == process)
            .select(
                F.col("person_id").alias("id"),
                F.col("username").alias("orcid"),
                first.alias("first_name"),
                last.alias("last_name"),
                F.concat_ws(" ", "first_name", "last_name").alias("short_name"),
                F.concat(first, F.lit(" "), last, F.lit(" ("), F.coalesce("username", F.lit("")), F.lit(")"))
                .alias("long_name"),
                F.coalesce("email", F.lit("Unknown")).alias("email"),
                F.coalesce("organization_id", F.lit(-1).cast("bigint")).alias("organization_id"),
            ))


def _offers(process: str):
    return F.array_contains(F.col("process_abbrs"), process)


def dim_resources(resources: DataFrame, process: str = PROCESS) -> DataFrame:
    return (resources.where(_offers(process))
            .select(F.col("resource_id").alias("id"), F.col("resource_name").alias("name"),
                    F.col("display_resource_name").alias("display_name"), "resource_type_id",
                    F.col("unit_type_id").alias("resource_unit_type_id")))


def dim_resource_types(resources: DataFrame, lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    used = dim_resources(resources, process).select(F.col("resource_type_id").alias("id")).where(F.col("id").isNotNull())
    types = _codes(lookup_codes, "resource_type").select(F.col("code_id").alias("id"), "name", "display_name")
    return types.join(used, "id", "left_semi")


def dim_unit_types(resources: DataFrame, lookup_codes: DataFrame, process: str = PROCESS) -> DataFrame:
    used = dim_resources(resources, process).select(F.col("resource_unit_type_id").alias("id"))
    units = _codes(lookup_codes, "unit_type").select(F.col("code_id").alias("id"), "name", "display_name")
    return units.join(used, "id", "left_semi")


def all_dimensions(t, process: str = PROCESS) -> dict[str, DataFrame]:
    """The eleven scoped dimension tables of the warehouse, by table name."""
    lc = t.lookup_codes
    return {
        "opportunities": dim_opportunities(lc, process),
        "allocation_types": dim_allocation_types(lc, process),
        "request_types": dim_request_types(lc, process),
        "action_types": dim_action_types(lc, process),
        "action_status_types": dim_action_status_types(lc),
        "request_masters": dim_request_masters(t.alloc_requests, process),
        "organizations": dim_organizations(lc, process),
        "people": dim_people(t.alloc_people, process),
        "resources": dim_resources(t.alloc_resources, process),
        "resource_types": dim_resource_types(t.alloc_resources, lc, process),
        "unit_types": dim_unit_types(t.alloc_resources, lc, process),
    }
