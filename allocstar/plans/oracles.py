"""DuckDB statements that state what the allocation, catalog and cloud queries return.

They read the raw input tables as views under their table names and are used
to test the Spark jobs at small scale. Shared steps are common table
expressions composed into each statement.
"""

from __future__ import annotations

TZ = "America/New_York"
OPEN_END = "TIMESTAMPTZ '9999-01-01 00:00:00+00'"

KEYS = ("opportunity_id, allocation_type_id, request_master_id, request_type_id, pi_person_id, "
        "pi_organization_id, action_type_id, action_status_type_id, resource_id, resource_type_id, "
        "resource_unit_type_id")


def _day(ts: str) -> str:
    local = f"timezone('{TZ}', {ts})"
    return f"CAST(year({local}) * 100000 + dayofyear({local}) AS INTEGER)"


# The as-of PI of every request: earliest-ending qualifying PI role, lowest person id on ties.
PI_AS_OF_REQUEST_CTE = f"""
pi_roles AS (
  SELECT request_id, r.person_id AS person_id, coalesce(r.end_date, {OPEN_END}) AS end_key
  FROM (SELECT request_id, entry_date, unnest(roles) AS r FROM alloc_requests)
  WHERE r.role_type = 'PI' AND coalesce(r.end_date, {OPEN_END}) >= entry_date),
pi_pick AS (
  SELECT request_id, person_id FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY end_key, person_id) AS rn FROM pi_roles)
  WHERE rn = 1),
pi AS (
  SELECT q.request_id, CAST(coalesce(p.person_id, -1) AS BIGINT) AS pi_person_id,
         CAST(CASE WHEN p.person_id IS NULL THEN -1 ELSE coalesce(pe.organization_id, -1) END AS BIGINT)
           AS pi_organization_id
  FROM alloc_requests q LEFT JOIN pi_pick p USING (request_id)
  LEFT JOIN alloc_people pe ON pe.person_id = p.person_id)"""

STAGING_CTE = PI_AS_OF_REQUEST_CTE + f""",
staging AS (
  SELECT a.action_resource_id, q.opportunity_id, o.parent_id AS allocation_type_id, q.request_master_id,
         q.request_id, q.request_type_id, pi.pi_person_id, pi.pi_organization_id,
         CASE WHEN a.resource_amount_type_id = 1 THEN {_day('x.entry_date')} ELSE {_day('x.date_resolved')} END
           AS day_id,
         x.action_id, x.action_type_id, x.action_status_type_id, a.resource_amount_type_id, a.resource_id,
         CASE WHEN a.resource_amount_type_id = 1 THEN CAST(round(a.resource_amount) AS BIGINT) END AS requested,
         CASE WHEN a.resource_amount_type_id = 2 THEN CAST(round(a.resource_amount) AS BIGINT) END AS awarded,
         CASE WHEN a.resource_amount_type_id = 3 THEN CAST(round(a.resource_amount) AS BIGINT) END AS recommended,
         CAST(q.is_deleted AS INTEGER) AS request_is_deleted, CAST(x.is_deleted AS INTEGER) AS action_is_deleted
  FROM alloc_amounts a
  JOIN alloc_actions x ON x.action_id = a.action_id AND x.date_resolved IS NOT NULL
  JOIN alloc_requests q ON q.request_id = x.request_id AND q.process_abbr = 'NAIRR'
  JOIN lookup_codes o ON o.kind = 'opportunity' AND o.code_id = q.opportunity_id
  JOIN pi ON pi.request_id = q.request_id)"""

RESOURCE_MAP_CTE = """
rmap AS (
  SELECT r.resource_id, w.code_id AS warehouse_resource_id, w.display_name AS code
  FROM alloc_resources r JOIN lookup_codes w
    ON w.kind = 'warehouse_resource'
   AND lower(strip_accents(rtrim(r.resource_name))) = lower(strip_accents(rtrim(w.name))))"""

FACTS_CTE = STAGING_CTE + "," + RESOURCE_MAP_CTE + """,
facts AS (
  SELECT s.* EXCLUDE (resource_id), m.warehouse_resource_id AS resource_id, r.resource_type_id,
         r.unit_type_id AS resource_unit_type_id
  FROM staging s JOIN rmap m ON m.resource_id = s.resource_id
  JOIN alloc_resources r ON r.resource_id = s.resource_id
  WHERE s.request_is_deleted = 0 AND s.action_is_deleted = 0)"""

MEASURES = """count(DISTINCT request_id) AS request_count, count(DISTINCT action_id) AS action_count,
  count(*) AS resource_action_count, CAST(sum(requested) AS BIGINT) AS total_requested,
  CAST(sum(awarded) AS BIGINT) AS total_awarded, CAST(sum(recommended) AS BIGINT) AS total_recommended"""

DAY_AGG_CTE = FACTS_CTE + f""",
day_agg AS (
  SELECT day_id, CAST(day_id // 100000 AS INTEGER) AS year, {KEYS}, {MEASURES},
         list_sort(list(DISTINCT action_resource_id)) AS action_resource_ids
  FROM facts GROUP BY day_id, {KEYS}),
day_facts AS (
  SELECT *, make_date(CAST(day_id // 100000 AS INTEGER), 1, 1) + CAST(day_id % 100000 - 1 AS INTEGER) AS local_day
  FROM day_agg)"""

STATS = """count(DISTINCT pi_person_id) AS active_pi_count, count(DISTINCT request_master_id) AS active_project_count,
  count(DISTINCT resource_id) AS active_resource_count,
  CAST(coalesce(sum(coalesce(total_requested, 0)), 0) AS BIGINT) AS total_requested,
  CAST(coalesce(sum(coalesce(total_recommended, 0)), 0) AS BIGINT) AS total_recommended,
  CAST(sum(total_awarded) AS BIGINT) AS total_awarded"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


PI_AS_OF_REQUEST_SQL = _with(PI_AS_OF_REQUEST_CTE, "SELECT request_id, pi_person_id, pi_organization_id FROM pi")

STAGE_RESOURCE_ACTIONS_SQL = _with(STAGING_CTE, "SELECT * FROM staging")

MAP_RESOURCES_SQL = _with(RESOURCE_MAP_CTE, "SELECT resource_id, warehouse_resource_id, code FROM rmap")

AGGREGATE_BY_DAY_SQL = _with(DAY_AGG_CTE, f"""
SELECT day_id, year, {KEYS}, request_count, action_count, resource_action_count, total_requested, total_awarded,
       total_recommended, action_resource_ids FROM day_agg""")


def _period(unit: str, ordinal: str) -> str:
    return f"""
  SELECT '{unit}' AS unit, CAST(year(d) * 100000 + {ordinal} AS INTEGER) AS period_id, CAST(year(d) AS INTEGER) AS year,
         {KEYS}, {MEASURES}
  FROM (SELECT *, make_date(CAST(day_id // 100000 AS INTEGER), 1, 1) + CAST(day_id % 100000 - 1 AS INTEGER) AS d
        FROM facts)
  GROUP BY 1, 2, 3, {KEYS}"""


AGGREGATE_BY_PERIOD_SQL = _with(FACTS_CTE, _period("month", "month(d)") + "\nUNION ALL" +
                                _period("quarter", "quarter(d)") + "\nUNION ALL" + _period("year", "0"))

AGGREGATE_LINEAGE_SQL = _with(DAY_AGG_CTE, """
SELECT list_min(action_resource_ids) AS agg_id, unnest(action_resource_ids) AS action_resource_id FROM day_agg""")

RESOURCE_MONTH_AWARDS_SQL = _with(DAY_AGG_CTE, f"""
SELECT d.resource_id, coalesce(replace(w.display_name, '-', ' '), 'Unknown') AS resource,
       CAST(year(local_day) * 100000 + month(local_day) AS INTEGER) AS month_id, {STATS}
FROM day_facts d LEFT JOIN lookup_codes w ON w.kind = 'warehouse_resource' AND w.code_id = d.resource_id
GROUP BY 1, 2, 3""")

ALLOCATION_TOTALS_SQL = _with(DAY_AGG_CTE, f"""
SELECT {STATS} FROM day_agg WHERE day_id BETWEEN 202400001 AND 202400366""")

ACTIONS_TIMESERIES_SQL = _with(DAY_AGG_CTE, f"""
SELECT CAST(year(local_day) * 100000 + quarter(local_day) AS INTEGER) AS quarter_id, d.action_status_type_id,
       coalesce(s.name, 'Unknown') AS name, {STATS}
FROM day_facts d LEFT JOIN lookup_codes s ON s.kind = 'action_status_type' AND s.code_id = d.action_status_type_id
GROUP BY 1, 2, 3""")

FILTER_BY_DIMENSION_SQL = _with(DAY_AGG_CTE, f"""
SELECT CAST(year(local_day) * 100000 + month(local_day) AS INTEGER) AS month_id, {STATS}
FROM day_facts
WHERE resource_id BETWEEN 2000 AND 2014
  AND resource_id IN (SELECT code_id FROM lookup_codes WHERE kind = 'warehouse_resource')
  AND pi_organization_id BETWEEN 1000 AND 1059
  AND pi_organization_id IN (SELECT code_id FROM lookup_codes WHERE kind = 'organization' AND process_abbr = 'NAIRR')
GROUP BY 1""")

ACTION_ALLOCATION_DATES_CTE = f"""
action_dates AS (
  SELECT action_id, request_id, timezone('{TZ}', d.begin_date) AS begin_date, timezone('{TZ}', d.end_date) AS end_date
  FROM (SELECT action_id, request_id, unnest(allocation_dates) AS d FROM alloc_actions)
  WHERE d.date_type = 'Approved'
    AND request_id IN (SELECT request_id FROM alloc_requests WHERE process_abbr = 'NAIRR'))"""

ACTION_ALLOCATION_DATES_SQL = _with(ACTION_ALLOCATION_DATES_CTE, "SELECT * FROM action_dates")

REQUEST_ALLOCATION_DATES_SQL = _with(ACTION_ALLOCATION_DATES_CTE, """
SELECT request_id, min(begin_date) AS begin_date, max(end_date) AS end_date, count(*) AS action_count
FROM action_dates GROUP BY request_id""")


def _scoped_dim(kind: str) -> str:
    return f"""SELECT code_id AS id, name, display_name FROM lookup_codes
WHERE kind = '{kind}' AND process_abbr = 'NAIRR'
"""


DIM_OPPORTUNITIES_SQL = _scoped_dim("opportunity")
DIM_ALLOCATION_TYPES_SQL = _scoped_dim("allocation_type")
DIM_REQUEST_TYPES_SQL = _scoped_dim("request_type")
DIM_ACTION_TYPES_SQL = _scoped_dim("action_type")
DIM_ACTION_STATUS_TYPES_SQL = "SELECT code_id AS id, name, display_name FROM lookup_codes WHERE kind = 'action_status_type'\n"
DIM_REQUEST_MASTERS_SQL = """SELECT request_master_id AS id, min(upper(request_number)) AS request_number
FROM alloc_requests WHERE process_abbr = 'NAIRR' AND request_number IS NOT NULL GROUP BY request_master_id
"""
DIM_ORGANIZATIONS_SQL = """SELECT code_id AS id, name, display_name AS abbr FROM lookup_codes
WHERE kind = 'organization' AND process_abbr = 'NAIRR'
"""
DIM_PEOPLE_SQL = """SELECT person_id AS id, username AS orcid, coalesce(first_name, '') AS first_name,
       coalesce(last_name, '') AS last_name, concat_ws(' ', first_name, last_name) AS short_name,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' (' || username || ')' AS long_name,
       coalesce(email, 'Unknown') AS email, CAST(coalesce(organization_id, -1) AS BIGINT) AS organization_id
FROM alloc_people WHERE process_abbr = 'NAIRR'
"""
DIM_RESOURCES_SQL = """SELECT resource_id AS id, resource_name AS name, display_resource_name AS display_name,
       resource_type_id, unit_type_id AS resource_unit_type_id
FROM alloc_resources WHERE list_contains(process_abbrs, 'NAIRR')
"""
DIM_RESOURCE_TYPES_SQL = """SELECT code_id AS id, name, display_name FROM lookup_codes
WHERE kind = 'resource_type' AND code_id IN (
  SELECT resource_type_id FROM alloc_resources WHERE list_contains(process_abbrs, 'NAIRR'))
"""
DIM_UNIT_TYPES_SQL = """SELECT code_id AS id, name, display_name FROM lookup_codes
WHERE kind = 'unit_type' AND code_id IN (
  SELECT unit_type_id FROM alloc_resources WHERE list_contains(process_abbrs, 'NAIRR'))
"""

PROJECT_SCIENCE_FIELDS_SQL = """SELECT q.request_number AS project, f.name AS field
FROM (SELECT request_number, unnest(fos_type_ids) AS fos_id FROM alloc_requests
      WHERE process_abbr = 'NAIRR' AND request_number IS NOT NULL) q
JOIN lookup_codes f ON f.kind = 'fos_type' AND f.code_id = q.fos_id
"""

PERSON_NAMES_SQL = """SELECT p.person_id, p.username, p.first_name, p.last_name,
       trim(coalesce(o.display_name, o.name)) AS organization
FROM alloc_people p JOIN lookup_codes o
  ON o.kind = 'organization' AND o.code_id = p.organization_id AND o.process_abbr = 'NAIRR'
"""

CURRENT_PROJECT_PIS_SQL = """SELECT DISTINCT lower(q.request_number) AS project, trim(p.first_name) AS first_name,
       trim(coalesce(p.last_name, '')) || ' (PI)' AS last_name
FROM (SELECT request_number, unnest(roles) AS r FROM alloc_requests
      WHERE process_abbr = 'NAIRR' AND request_number IS NOT NULL) q
JOIN alloc_people p ON p.person_id = q.r.person_id
WHERE q.r.role_type = 'PI' AND q.r.end_date IS NULL AND (p.first_name IS NOT NULL OR p.last_name IS NOT NULL)
"""

LATEST_PROJECT_PI_SQL = """SELECT project, first_name, last_name, organization FROM (
  SELECT q.request_number AS project, p.first_name, p.last_name,
         trim(coalesce(o.display_name, o.name)) AS organization,
         row_number() OVER (PARTITION BY q.request_number
                            ORDER BY q.r.begin_date DESC NULLS FIRST, p.person_id) AS rn
  FROM (SELECT request_number, unnest(roles) AS r FROM alloc_requests WHERE request_number IS NOT NULL) q
  JOIN alloc_people p ON p.person_id = q.r.person_id
  JOIN lookup_codes o ON o.kind = 'organization' AND o.code_id = p.organization_id AND o.process_abbr = 'NAIRR'
  WHERE q.r.role_type = 'PI')
WHERE rn = 1
"""

# People, then projects with their latest PI, in export order (nulls first; organization last on ties).
NAMES_DIRECTORY_SQL = f"""SELECT row_number() OVER (ORDER BY section, name_key NULLS FIRST, first_name NULLS FIRST,
                                  last_name NULLS FIRST, organization NULLS FIRST) AS position,
       section, name_key, first_name, last_name, organization
FROM (SELECT 1 AS section, username AS name_key, first_name, last_name, organization FROM ({PERSON_NAMES_SQL.strip()})
      UNION ALL
      SELECT 2, project, first_name, last_name, organization FROM ({LATEST_PROJECT_PI_SQL.strip()}))
"""

CLOUD_PROJECT_MAP_SQL = r"""SELECT DISTINCT q.request_number AS project, q.request_number AS account,
       regexp_replace(CASE WHEN starts_with(r.resource_name, '(') THEN r.resource_name
                           ELSE split_part(r.resource_name, '(', 1) END, '[^\p{L}\p{N}_]', '-', 'g') AS resource
FROM alloc_amounts a
JOIN alloc_resources r ON r.resource_id = a.resource_id AND r.production_begin_date IS NOT NULL
 AND r.resource_name IN ('AWS Cloud Credits', 'Azure Cloud (Research)', 'Google Cloud (Research)', 'IBM Cloud',
                         'NVIDIA DGX Cloud', 'Jetstream2')
JOIN alloc_actions x ON x.action_id = a.action_id
JOIN alloc_requests q ON q.request_id = x.request_id AND q.process_abbr = 'NAIRR' AND q.request_number IS NOT NULL
"""

CONFORM_FUNDS_CTE = """
staged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY load_date DESC, title DESC) AS rn
                 FROM cloud_funds) WHERE rn = 1),
conformed AS (
  SELECT s.fund_id, fu.code_id AS funder_id, pe.code_id AS pi_person_id, di.code_id AS nsf_directorate_id,
         dv.code_id AS nsf_division_id, CAST(coalesce(fs.code_id, -1) AS BIGINT) AS field_of_science_id,
         CASE WHEN s.fund_id = '-1' THEN 'Unknown' WHEN starts_with(s.fund_id, 'NAIRR') THEN s.fund_id
              ELSE 'NAIRR' || s.fund_id END AS project_id,
         s.fund_id || ' ' || s.title AS title, s.start_date, s.end_date,
         CAST(year(s.start_date) * 100000 + dayofyear(s.start_date) AS INTEGER) AS start_day_id,
         CAST(year(s.end_date) * 100000 + dayofyear(s.end_date) AS INTEGER) AS end_day_id
  FROM staged s
  JOIN lookup_codes fu ON fu.kind = 'funder' AND fu.name = s.funder
  JOIN lookup_codes pe ON pe.kind = 'cloud_person' AND pe.display_name = s.pi_id
  JOIN lookup_codes di ON di.kind = 'nsf_directorate' AND di.name = s.nsf_directorate
  JOIN lookup_codes dv ON dv.kind = 'nsf_division' AND dv.name = s.nsf_division AND dv.parent_id = di.code_id
  LEFT JOIN lookup_codes fs ON fs.kind = 'field_of_science' AND fs.name = s.field_of_science)"""

CONFORM_FUNDS_SQL = _with(CONFORM_FUNDS_CTE, "SELECT * FROM conformed")

FUND_PERIODS_CTE = CONFORM_FUNDS_CTE + """,
periods AS (
  SELECT fund_id, CAST(year(m) * 100000 + month(m) AS INTEGER) AS month_id
  FROM (SELECT fund_id, unnest(generate_series(
          date_trunc('month', greatest(start_date, DATE '2024-01-01')),
          date_trunc('month', least(coalesce(end_date, DATE '2025-06-30'), DATE '2025-06-30')),
          INTERVAL 1 MONTH)) AS m
        FROM conformed
        WHERE greatest(start_date, DATE '2024-01-01') <= least(coalesce(end_date, DATE '2025-06-30'), DATE '2025-06-30')))"""

FUND_PERIODS_SQL = _with(FUND_PERIODS_CTE, "SELECT fund_id, month_id FROM periods")

ACTIVE_FUNDS_BY_DIRECTORATE_SQL = _with(FUND_PERIODS_CTE, """
SELECT p.month_id, c.nsf_directorate_id, d.display_name AS name, count(DISTINCT p.fund_id) AS active_fund_count
FROM periods p JOIN conformed c USING (fund_id)
LEFT JOIN lookup_codes d ON d.kind = 'nsf_directorate' AND d.code_id = c.nsf_directorate_id
GROUP BY 1, 2, 3""")

CLOUD_SPEND_BY_PROVIDER_SQL = """SELECT lower(cloud_provider) AS cloud_provider,
       CAST(year(usage_date) * 100000 + month(usage_date) AS INTEGER) AS month_id,
       CAST(sum(cost) AS DECIMAL(28, 2)) AS total_cloud_spend, count(*) AS lines
FROM cloud_spend GROUP BY 1, 2
"""

CLOUD_SPEND_BY_PROJECT_SQL = _with(CONFORM_FUNDS_CTE + """,
lines AS (
  SELECT s.*, CASE WHEN starts_with(s.fund_id, 'NAIRR') THEN s.fund_id ELSE 'NAIRR' || s.fund_id END AS project_id
  FROM cloud_spend s),
flagged AS (
  SELECT l.*, EXISTS (SELECT 1 FROM conformed c WHERE c.project_id = l.project_id AND c.start_date <= l.usage_date
                      AND (c.end_date IS NULL OR l.usage_date <= c.end_date)) AS in_period
  FROM lines l)""", """
SELECT project_id, service, CAST(sum(cost) AS DECIMAL(28, 2)) AS total,
       CAST(sum(CASE WHEN in_period THEN cost ELSE 0 END) AS DECIMAL(28, 2)) AS in_period_total, count(*) AS lines
FROM flagged GROUP BY 1, 2""")

ACCOUNT_MAP_BUILD_SQL = """SELECT sheet, site_account, project FROM (
  SELECT sheet, CASE WHEN sheet IN ('psc', 'sdsc') THEN lower(site_account) ELSE site_account END AS site_account,
         arg_max_null(lower(project), row_no) AS project
  FROM account_sheets GROUP BY 1, 2)
WHERE project IS NOT NULL
"""

# Day-aggregate rows of a local-day range, each with one of its lineage facts.
def _range_facts(first_day: str, last_day: str, where: str = "") -> str:
    return f"""
range_facts AS (
  SELECT resource_id, request_master_id, pi_person_id, unnest(action_resource_ids) AS action_resource_id
  FROM day_facts WHERE local_day BETWEEN DATE '{first_day}' AND DATE '{last_day}' {where}),
dim_people AS ({DIM_PEOPLE_SQL.strip()})"""


def drill_through_sql(first_day: str, last_day: str, status_ids=(400,)) -> str:
    """Distinct (resource label, PI long name) behind the chosen statuses' day aggregates."""
    statuses = ", ".join(str(int(s)) for s in status_ids)
    cte = DAY_AGG_CTE + "," + _range_facts(
        first_day, last_day, f"AND action_status_type_id IN ({statuses})")
    return _with(cte, """
SELECT DISTINCT replace(m.code, '-', ' ') AS resource, p.long_name AS pi
FROM range_facts f JOIN staging s USING (action_resource_id)
JOIN rmap m ON m.resource_id = s.resource_id
JOIN dim_people p ON p.id = s.pi_person_id""")


def export_raw_records_sql(first_day: str, last_day: str) -> str:
    """Raw-record fields of the lineage facts of a day range; distinct unless one day."""
    cte = (DAY_AGG_CTE + "," + ACTION_ALLOCATION_DATES_CTE + "," + _range_facts(first_day, last_day) + """,
request_dates AS (
  SELECT request_id, min(begin_date) AS begin_date, max(end_date) AS end_date FROM action_dates GROUP BY 1),
projects AS (""" + DIM_REQUEST_MASTERS_SQL.strip() + ")")
    distinct = "" if first_day == last_day else "DISTINCT"
    return _with(cte, f"""
SELECT {distinct} replace(w.display_name, '-', ' ') AS resource, q.request_number AS project,
       p.first_name AS pi_first_name, p.last_name AS pi_last_name, p.email AS pi_email,
       coalesce(strftime(d.begin_date, '%Y-%m-%d %H:%M:%S'), 'N/A') AS allocation_begin,
       coalesce(strftime(d.end_date, '%Y-%m-%d %H:%M:%S'), 'N/A') AS allocation_end
FROM range_facts f JOIN staging s USING (action_resource_id)
JOIN lookup_codes w ON w.kind = 'warehouse_resource' AND w.code_id = f.resource_id
JOIN projects q ON q.id = f.request_master_id
JOIN dim_people p ON p.id = f.pi_person_id
JOIN request_dates d ON d.request_id = s.request_id""")


# Summary of the warehouse build: per unit and period, aggregate rows and summed measures.
_SUMS = """count(*) AS groups, CAST(sum(resource_action_count) AS BIGINT) AS resource_action_count,
  CAST(sum(total_requested) AS BIGINT) AS total_requested, CAST(sum(total_awarded) AS BIGINT) AS total_awarded,
  CAST(sum(total_recommended) AS BIGINT) AS total_recommended"""

ALLOCATION_WAREHOUSE_BUILD_SQL = _with(
    DAY_AGG_CTE + ",\nperiods AS (" + _period("month", "month(d)") + "\nUNION ALL" + _period("quarter", "quarter(d)")
    + "\nUNION ALL" + _period("year", "0") + ")", f"""
SELECT 'day' AS unit, day_id AS period_id, {_SUMS} FROM day_agg GROUP BY day_id
UNION ALL
SELECT unit, period_id, {_SUMS} FROM periods GROUP BY unit, period_id""")


# Member labels of the eleven allocation dimensions as one (dimension, id, name) table.
DIMENSION_LABELS_CTE = f"""
labels AS (
  SELECT DISTINCT * FROM (
    SELECT 'allocation_type' AS dimension, id, name FROM ({_scoped_dim("allocation_type").strip()})
    UNION ALL SELECT 'opportunity', id, name FROM ({_scoped_dim("opportunity").strip()})
    UNION ALL SELECT 'request_master', id, request_number FROM ({DIM_REQUEST_MASTERS_SQL.strip()})
    UNION ALL SELECT 'request_type', id, name FROM ({_scoped_dim("request_type").strip()})
    UNION ALL SELECT 'pi_xrasperson', id, long_name FROM ({DIM_PEOPLE_SQL.strip()})
    UNION ALL SELECT 'pi_organization', id, name FROM ({DIM_ORGANIZATIONS_SQL.strip()})
    UNION ALL SELECT 'action_type', id, name FROM ({_scoped_dim("action_type").strip()})
    UNION ALL SELECT 'action_status_type', id, name FROM ({DIM_ACTION_STATUS_TYPES_SQL.strip()})
    UNION ALL SELECT 'resource', code_id, replace(display_name, '-', ' ') FROM lookup_codes
              WHERE kind = 'warehouse_resource'
    UNION ALL SELECT 'resource_xrastype', id, name FROM ({DIM_RESOURCE_TYPES_SQL.strip()})
    UNION ALL SELECT 'resource_unit_type', id, name FROM ({DIM_UNIT_TYPES_SQL.strip()})))"""

# (dimension name, fact key) of the allocation dimensions.
DIMENSION_KEYS = [("allocation_type", "allocation_type_id"), ("opportunity", "opportunity_id"),
                  ("request_master", "request_master_id"), ("request_type", "request_type_id"),
                  ("pi_xrasperson", "pi_person_id"), ("pi_organization", "pi_organization_id"),
                  ("action_type", "action_type_id"), ("action_status_type", "action_status_type_id"),
                  ("resource", "resource_id"), ("resource_xrastype", "resource_type_id"),
                  ("resource_unit_type", "resource_unit_type_id")]


def _per_dimension(select: str) -> str:
    return "\nUNION ALL\n".join(select.format(name=n, key=k) for n, k in DIMENSION_KEYS)


ACTIONS_BY_DIMENSION_SQL = _with(DAY_AGG_CTE + "," + DIMENSION_LABELS_CTE + ",\nstats AS (\n" + _per_dimension(
    "SELECT '{name}' AS dimension, CAST({key} AS BIGINT) AS id, " + STATS + "\nFROM day_agg GROUP BY {key}")
    + ")", """
SELECT s.dimension, s.id, coalesce(l.name, 'Unknown') AS name, s.* EXCLUDE (dimension, id)
FROM stats s LEFT JOIN labels l ON l.dimension = s.dimension AND l.id = s.id""")

BUILD_FILTER_LISTS_SQL = _with(DAY_AGG_CTE + "," + DIMENSION_LABELS_CTE + ",\nmembers AS (\n" + _per_dimension(
    "SELECT DISTINCT '{name}' AS dimension, CAST({key} AS BIGINT) AS id FROM day_agg WHERE {key} IS NOT NULL")
    + ")", """
SELECT m.dimension, m.id, coalesce(l.name, 'Unknown') AS name
FROM members m LEFT JOIN labels l ON l.dimension = m.dimension AND l.id = m.id""")

DIMENSION_VALUES_SQL = f"""SELECT id, long_name AS name, short_name, row_number() OVER (ORDER BY id) AS order_id
FROM ({DIM_PEOPLE_SQL.strip()})
"""

# A catalog member without a code keeps a null label, ordered first.
DESCRIBE_FILTER_SQL = """SELECT label, row_number() OVER (ORDER BY label NULLS FIRST) AS order_id FROM (
  SELECT DISTINCT replace(display_name, '-', ' ') AS label FROM lookup_codes
  WHERE kind = 'warehouse_resource' AND code_id BETWEEN 2000 AND 2040)
"""

# Export order: rows without a known parent first, then parent name descending, ties by code id.
SCIENCE_HIERARCHY_SQL = """SELECT f.name, f.name AS display_name, coalesce(p.name, '') AS parent_name,
       row_number() OVER (ORDER BY p.name IS NOT NULL, p.name DESC, f.code_id) AS order_id
FROM lookup_codes f
LEFT JOIN (SELECT DISTINCT code_id, name FROM lookup_codes WHERE kind = 'fos_type') p ON p.code_id = f.parent_id
WHERE f.kind = 'fos_type' AND f.process_abbr = 'NAIRR'
"""

# Walk each field of science up to its root; the deepest step holds the root and the full path.
SCIENCE_LINEAGE_SQL = """WITH RECURSIVE
nodes AS (SELECT DISTINCT code_id, name, parent_id FROM lookup_codes WHERE kind = 'fos_type'),
walk AS (
  SELECT code_id, code_id AS cur, 0 AS depth, name AS path FROM nodes
  UNION ALL
  SELECT w.code_id, up.code_id, w.depth + 1, up.name || ' > ' || w.path
  FROM walk w JOIN nodes here ON here.code_id = w.cur JOIN nodes up ON up.code_id = here.parent_id)
SELECT code_id, CAST(max(depth) AS INTEGER) AS depth, arg_max(cur, depth) AS root_id, arg_max(path, depth) AS path
FROM walk GROUP BY code_id
"""

PERSON_MAP_LOAD_SQL = """SELECT DISTINCT map_key AS username, try_cast(trim(created) AS TIMESTAMPTZ) AS username_create_time,
       first_name, last_name, organization, orcid
FROM id_maps WHERE map_kind = 'person'
"""

PROJECT_MAP_LOAD_SQL = """SELECT DISTINCT map_key AS account, nairr_project,
       try_cast(trim(created) AS TIMESTAMPTZ) AS account_create_time
FROM id_maps WHERE map_kind = 'project'
"""

# The approved actions of August 2023 to March 2024 and the raw export of August 2023 to October 2024.
DRILL_THROUGH_SQL = drill_through_sql("2023-08-01", "2024-03-31")
EXPORT_RAW_RECORDS_SQL = export_raw_records_sql("2023-08-01", "2024-10-31")

# Members of every allocation and cloud dimension; ``by_text`` and ``by_number`` are their sort keys.
_MEMBER_TABLES = [
    ("allocation_type", "name", "display_name", _scoped_dim("allocation_type")),
    ("opportunity", "name", "display_name", _scoped_dim("opportunity")),
    ("request_master", "request_number", "request_number", DIM_REQUEST_MASTERS_SQL),
    ("request_type", "name", "display_name", _scoped_dim("request_type")),
    ("pi_xrasperson", "long_name", "short_name", DIM_PEOPLE_SQL),
    ("pi_organization", "name", "abbr", DIM_ORGANIZATIONS_SQL),
    ("action_type", "name", "display_name", _scoped_dim("action_type")),
    ("action_status_type", "name", "display_name", DIM_ACTION_STATUS_TYPES_SQL),
    ("resource_xrastype", "name", "display_name", DIM_RESOURCE_TYPES_SQL),
    ("resource_unit_type", "name", "display_name", DIM_UNIT_TYPES_SQL)]

DIMENSION_MEMBERS_CTE = CONFORM_FUNDS_CTE + """,
members AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS dimension, CAST(id AS VARCHAR) AS id, {label} AS name, {short} AS short_name, "
    f"NULL AS by_text, id AS by_number FROM ({table.strip()})" for name, label, short, table in _MEMBER_TABLES) + """
  UNION ALL SELECT 'resource', CAST(code_id AS VARCHAR), replace(display_name, '-', ' '), replace(display_name, '-', ' '),
         NULL, code_id FROM lookup_codes WHERE kind = 'warehouse_resource'
  UNION ALL SELECT kind, CAST(code_id AS VARCHAR),
         CASE WHEN kind IN ('funder', 'cloud_person', 'institution') THEN name ELSE display_name END,
         CASE kind WHEN 'field_of_science' THEN display_name ELSE name END,
         CASE WHEN kind NOT IN ('funder', 'cloud_provider') THEN name END, code_id
  FROM lookup_codes WHERE kind IN ('funder', 'cloud_provider', 'cloud_person', 'institution', 'nsf_directorate',
                                   'nsf_division', 'field_of_science')
  UNION ALL SELECT 'fund', fund_id, title, fund_id, fund_id, NULL FROM conformed
  UNION ALL SELECT 'project', fund_id, project_id, project_id, fund_id, NULL FROM conformed
  UNION ALL SELECT dimension, value, value, value, value, NULL FROM (
    SELECT a.key AS dimension, a.value AS value FROM (
      SELECT unnest(attrs) AS a FROM lookup_codes WHERE kind = 'institution')
    UNION SELECT 'location', location FROM cloud_spend UNION SELECT 'service', service FROM cloud_spend
    UNION SELECT 'sub_service', sub_service FROM cloud_spend
    UNION SELECT 'billing_account', billing_account FROM cloud_spend) WHERE value IS NOT NULL)"""

DIMENSION_MEMBERS_SQL = _with(DIMENSION_MEMBERS_CTE, """
SELECT dimension, id, name, short_name, row_number() OVER (
  PARTITION BY dimension ORDER BY by_text NULLS FIRST, by_number NULLS FIRST, id) AS order_id
FROM members""")

# Billing lines with the fund they name, else their project's fund.
_CREDITED_SPEND_CTE = """
credited AS (
  SELECT s.*, coalesce(named.fund_id, same.fund_id) AS fund, coalesce(named.start_date, same.start_date) AS fund_start,
         coalesce(named.end_date, CASE WHEN named.fund_id IS NULL THEN same.end_date END) AS fund_end
  FROM cloud_spend s LEFT JOIN conformed named ON named.fund_id = s.fund_id
  LEFT JOIN conformed same ON named.fund_id IS NULL AND same.project_id
    = CASE WHEN starts_with(s.fund_id, 'NAIRR') THEN s.fund_id ELSE 'NAIRR' || s.fund_id END)"""

CLOUD_WAREHOUSE_BUILD_SQL = _with(CONFORM_FUNDS_CTE + "," + _CREDITED_SPEND_CTE, """
SELECT usage_date, coalesce(fund, 'Unknown') AS fund_id, lower(cloud_provider) AS cloud_provider, location, service,
       sub_service, billing_account, sum(cost) AS total_cloud_spend,
       sum(CASE WHEN usage_date < fund_start OR usage_date > fund_end THEN cost ELSE 0 END) AS outside_period,
       count(*) AS lines
FROM credited GROUP BY ALL""")

# Each line's member of every cloud dimension, checked against the listed members.
SPEND_TIMESERIES_SQL = _with(DIMENSION_MEMBERS_CTE + "," + _CREDITED_SPEND_CTE + """,
wide AS (
  SELECT c.*, f.*, p.parent_id AS institution_id, i.attrs,
         (SELECT min(code_id) FROM lookup_codes l WHERE l.kind = 'cloud_provider' AND lower(l.name) = lower(c.cloud_provider))
           AS provider_id
  FROM credited c LEFT JOIN conformed f ON f.fund_id = c.fund
  LEFT JOIN lookup_codes p ON p.kind = 'cloud_person' AND p.code_id = f.pi_person_id
  LEFT JOIN lookup_codes i ON i.kind = 'institution' AND i.code_id = p.parent_id),
keyed AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS dimension, CAST({key} AS VARCHAR) AS member, usage_date, cost FROM wide" for name, key in [
        ("fund", "fund"), ("project", "fund"), ("funder", "funder_id"), ("cloud_person", "pi_person_id"),
        ("nsf_directorate", "nsf_directorate_id"), ("nsf_division", "nsf_division_id"),
        ("field_of_science", "field_of_science_id"), ("institution", "institution_id"), ("cloud_provider", "provider_id"),
        *[(c, c) for c in ("location", "service", "sub_service", "billing_account")],
        *[(a, f"list_min(list_transform(list_filter(attrs, lambda a: a.key = '{a}'), lambda a: a.value))")
          for a in ("carnegie_classification", "carnegie_research_designation", "epscor", "city", "state", "country")]]) + ")", """
SELECT k.dimension, coalesce(m.id, 'Unknown') AS id, CASE WHEN m.id IS NULL THEN 'Unknown' ELSE m.name END AS name,
       CAST(year(usage_date) * 100000 + month(usage_date) AS INTEGER) AS month_id, sum(cost) AS total_cloud_spend,
       count(*) AS lines
FROM keyed k LEFT JOIN members m ON m.dimension = k.dimension AND m.id = k.member GROUP BY ALL""")


ORACLE_SQL: dict[str, str] = {
    "pi_as_of_request": PI_AS_OF_REQUEST_SQL,
    "stage_resource_actions": STAGE_RESOURCE_ACTIONS_SQL,
    "map_resources": MAP_RESOURCES_SQL,
    "aggregate_by_day": AGGREGATE_BY_DAY_SQL,
    "aggregate_by_period": AGGREGATE_BY_PERIOD_SQL,
    "aggregate_lineage": AGGREGATE_LINEAGE_SQL,
    "resource_month_awards": RESOURCE_MONTH_AWARDS_SQL,
    "allocation_totals": ALLOCATION_TOTALS_SQL,
    "actions_timeseries": ACTIONS_TIMESERIES_SQL,
    "filter_by_dimension": FILTER_BY_DIMENSION_SQL,
    "action_allocation_dates": ACTION_ALLOCATION_DATES_SQL,
    "request_allocation_dates": REQUEST_ALLOCATION_DATES_SQL,
    "dim_opportunities": DIM_OPPORTUNITIES_SQL,
    "dim_allocation_types": DIM_ALLOCATION_TYPES_SQL,
    "dim_request_types": DIM_REQUEST_TYPES_SQL,
    "dim_action_types": DIM_ACTION_TYPES_SQL,
    "dim_action_status_types": DIM_ACTION_STATUS_TYPES_SQL,
    "dim_request_masters": DIM_REQUEST_MASTERS_SQL,
    "dim_organizations": DIM_ORGANIZATIONS_SQL,
    "dim_people": DIM_PEOPLE_SQL,
    "dim_resources": DIM_RESOURCES_SQL,
    "dim_resource_types": DIM_RESOURCE_TYPES_SQL,
    "dim_unit_types": DIM_UNIT_TYPES_SQL,
    "project_science_fields": PROJECT_SCIENCE_FIELDS_SQL,
    "person_names": PERSON_NAMES_SQL,
    "current_project_pis": CURRENT_PROJECT_PIS_SQL,
    "latest_project_pi": LATEST_PROJECT_PI_SQL,
    "cloud_project_map": CLOUD_PROJECT_MAP_SQL,
    "account_map_build": ACCOUNT_MAP_BUILD_SQL,
    "drill_through": DRILL_THROUGH_SQL,
    "export_raw_records": EXPORT_RAW_RECORDS_SQL,
    "actions_by_dimension": ACTIONS_BY_DIMENSION_SQL,
    "build_filter_lists": BUILD_FILTER_LISTS_SQL,
    "dimension_values": DIMENSION_VALUES_SQL,
    "describe_filter": DESCRIBE_FILTER_SQL,
    "science_hierarchy": SCIENCE_HIERARCHY_SQL,
    "science_lineage": SCIENCE_LINEAGE_SQL,
    "person_map_load": PERSON_MAP_LOAD_SQL,
    "project_map_load": PROJECT_MAP_LOAD_SQL,
    "names_directory": NAMES_DIRECTORY_SQL,
    "allocation_warehouse_build": ALLOCATION_WAREHOUSE_BUILD_SQL,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLE_SQL)
