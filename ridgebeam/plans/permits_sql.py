"""DuckDB SQL equivalents of the permit jobs, using the default rules and views named after the input tables."""


def date_sql(col_name: str) -> str:
    """Return a SQL expression that parses a string column as a date."""
    return f"""CAST(coalesce(
        try_strptime(regexp_extract({col_name}, '^([0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}})([ T]|$)', 1), '%m/%d/%Y'),
        try_strptime(regexp_extract({col_name}, '^([0-9]{{4}}-[0-9][0-9]-[0-9][0-9])([ T]|$)', 1), '%Y-%m-%d')
    ) AS DATE)"""


_LICENSED_BUILDING = "license_no > 0 AND permit_type IN ('Bldg-New', 'Bldg-Addition', 'Bldg-Alter/Repair')"

_IS_CANDIDATE = r"""coalesce(
    regexp_matches(lower(work_description),
                   'adu|accessory|dwlling|dewlling|convert|a.d.u|^[as]b[\s\x0b\x85\p{Z}]*[0-9]')
    AND NOT regexp_matches(lower(work_description), 'fire|sprinkler|installation'), false)"""

ELIGIBLE_PERMITS_SQL = f"""
SELECT permit_id, license_no, permit_type, permit_sub_type, status, {date_sql("issue_date")} AS issue_date,
       {date_sql("status_date")} AS status_date, work_description, valuation
FROM permits
WHERE {_LICENSED_BUILDING} AND permit_sub_type = '1 or 2 Family Dwelling'
  AND status IN ('Permit Finaled', 'CofO Issued', 'CofC Issued', 'CofO on progress', 'OK for Cofc')"""

ADU_CANDIDATES_SQL = f"""
SELECT permit_id, license_no, issue_date, work_description FROM ({ELIGIBLE_PERMITS_SQL}) WHERE {_IS_CANDIDATE}"""

_VERDICTS_SQL = f"""
WITH eligible AS ({ELIGIBLE_PERMITS_SQL}),
     described AS (SELECT permit_id, lower(full_description) AS text FROM full_descriptions WHERE text <> '')
SELECT *, CASE
    WHEN permit_id IS NULL OR permit_id NOT IN (SELECT permit_id FROM described) THEN 'no_description'
    WHEN (permit_id IN (SELECT permit_id FROM eligible WHERE issue_date > DATE '2017-01-01')) IS NOT TRUE
        THEN 'issue_date'
    WHEN permit_id[1:2] NOT IN ('17', '18', '19', '20')
        OR NOT (permit_id[3:5] IN ('010', '014') OR permit_id[3:5] = '016' AND permit_id[9:11] = '000')
        THEN 'permit_code'
    WHEN permit_id NOT IN (
        SELECT permit_id FROM described WHERE NOT regexp_matches(text, 'supplemental|sprinkler|fire')
    ) THEN 'excluded_term'
    ELSE 'adu' END AS verdict
FROM eligible"""

ADU_PERMIT_TAGS_SQL = f"""
SELECT permit_id, license_no, permit_type, issue_date, verdict = 'adu' AS is_adu FROM ({_VERDICTS_SQL})"""

ADU_DESCRIPTIONS_SQL = f"""
SELECT * FROM full_descriptions
WHERE permit_id IN (SELECT permit_id FROM ({_VERDICTS_SQL}) WHERE verdict = 'adu')
  AND full_description <> '' AND NOT regexp_matches(lower(full_description), 'supplemental|sprinkler|fire')
QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY shard, row_no) = 1"""

ADU_TAG_AUDIT_SQL = f"""
SELECT {_IS_CANDIDATE} AS is_candidate, verdict, count(*) AS permit_rows FROM ({_VERDICTS_SQL}) GROUP BY ALL"""

UNIFIED_INSPECTIONS_SQL = f"""
SELECT replace(permit, ' ', '-') AS permit_id, {date_sql("inspection_date")} AS inspection_date,
       inspection_type, inspection_result, 'public' AS feed
FROM inspections
UNION ALL
SELECT permit_id, {date_sql("request_date")}, section_name, request_status, 'scraped' FROM inspection_requests"""

FIRST_INSPECTION_SQL = f"""
SELECT permit_id, inspection_date AS first_inspection_date, inspection_type AS first_inspection_type,
       inspection_result AS first_inspection_result, feed
FROM ({UNIFIED_INSPECTIONS_SQL})
WHERE permit_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY permit_id
    ORDER BY inspection_date NULLS LAST, feed, inspection_type NULLS LAST, inspection_result NULLS LAST) = 1"""

INSPECTION_SUMMARY_SQL = f"""
SELECT permit_id, min(inspection_date) AS first_inspection_date,
       count(*) FILTER (inspection_result = 'Approved') AS insp_count, count(*) AS inspection_rows
FROM ({UNIFIED_INSPECTIONS_SQL})
WHERE permit_id IS NOT NULL
GROUP BY permit_id"""

INSPECTION_FEED_OVERLAP_SQL = f"""
WITH unified AS ({UNIFIED_INSPECTIONS_SQL}),
     shared AS (SELECT * EXCLUDE (feed) FROM unified WHERE feed = 'public'
                INTERSECT ALL
                SELECT * EXCLUDE (feed) FROM unified WHERE feed = 'scraped')
SELECT permit_id, count(*) FILTER (feed = 'public') AS public_rows,
       count(*) FILTER (feed = 'scraped') AS scraped_rows, count(*) FILTER (feed = 'both') AS shared_rows,
       count(*) FILTER (feed = 'both' AND inspection_result = 'Approved') AS shared_approved,
       scraped_rows - shared_rows AS missing_in_public
FROM (SELECT * FROM unified UNION ALL SELECT *, 'both' FROM shared)
GROUP BY permit_id
HAVING scraped_rows > 0"""

PERMIT_PERFORMANCE_SQL = f"""
SELECT permit_id, license_no, permit_type, issue_date, status_date, valuation, verdict = 'adu' AS is_adu,
       first_inspection_date, insp_count, status_date - first_inspection_date AS construction_time,
       construction_time / insp_count AS norm_construction_time
FROM ({_VERDICTS_SQL}) JOIN ({INSPECTION_SUMMARY_SQL}) USING (permit_id)
WHERE insp_count > 3 AND construction_time > 30 AND construction_time < 1000"""

PERMIT_FACTS_SQL = f"SELECT * FROM ({PERMIT_PERFORMANCE_SQL}) WHERE norm_construction_time BETWEEN 8 AND 50"

FRESHNESS_WEIGHTS_SQL = f"""
SELECT permit_id, license_no, is_adu, freshness_days,
       freshness_days / nullif(max(freshness_days) OVER (PARTITION BY is_adu), 0) AS freshness_score,
       freshness_score * norm_construction_time AS proj_final_score
FROM (SELECT *, issue_date - if(is_adu, DATE '2017-01-01', DATE '2013-01-01') AS freshness_days
      FROM ({PERMIT_FACTS_SQL}))"""

_FUNNEL_COUNTS_SQL = "count(*) AS permit_rows, count(DISTINCT license_no) FILTER (license_no > 0) AS contractors"

PERMIT_FUNNEL_SQL = f"""
SELECT 1::BIGINT AS stage_no, 'raw' AS stage, {_FUNNEL_COUNTS_SQL} FROM permits
UNION ALL SELECT 2, 'licensed_building', {_FUNNEL_COUNTS_SQL} FROM permits WHERE {_LICENSED_BUILDING}
UNION ALL SELECT 3, 'eligible', {_FUNNEL_COUNTS_SQL} FROM ({ELIGIBLE_PERMITS_SQL})
UNION ALL SELECT 4, 'inspected', {_FUNNEL_COUNTS_SQL}
          FROM ({ELIGIBLE_PERMITS_SQL}) JOIN ({INSPECTION_SUMMARY_SQL}) USING (permit_id) WHERE insp_count >= 1
UNION ALL SELECT 5, 'measured', {_FUNNEL_COUNTS_SQL} FROM ({PERMIT_PERFORMANCE_SQL})
UNION ALL SELECT 6, 'trimmed', {_FUNNEL_COUNTS_SQL} FROM ({PERMIT_FACTS_SQL})
UNION ALL SELECT 7, 'adu', {_FUNNEL_COUNTS_SQL} FROM ({PERMIT_FACTS_SQL}) WHERE is_adu"""
