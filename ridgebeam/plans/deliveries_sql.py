"""DuckDB reference queries that fully recompute the incremental tables with all deliveries applied."""

from ridgebeam.plans.contractors_sql import CONTRACTOR_FEATURES_SQL
from ridgebeam.plans.permits_sql import (
    ELIGIBLE_PERMITS_SQL,
    INSPECTION_SUMMARY_SQL,
    UNIFIED_INSPECTIONS_SQL,
)

UPSERTED_INSPECTION_SUMMARY_SQL = f"""
SELECT * FROM ({INSPECTION_SUMMARY_SQL})
JOIN (SELECT permit_id, CASE WHEN bool_and(feed = 'public') THEN 'kept'
                             WHEN bool_and(feed = 'scraped') THEN 'inserted'
                             ELSE 'updated' END AS merge_action
      FROM ({UNIFIED_INSPECTIONS_SQL}) GROUP BY permit_id) USING (permit_id)"""

# No permit is flagged as an ADU before a crawl, so the initial load has every license with a fact in the public files.
REFRESHED_CONTRACTOR_FEATURES_SQL = f"""
SELECT *, license_no IN (
    SELECT license_no FROM ({ELIGIBLE_PERMITS_SQL})
    JOIN (SELECT permit_id, min(inspection_date) AS started, count(*) FILTER (inspection_result = 'Approved') AS passed
          FROM ({UNIFIED_INSPECTIONS_SQL}) WHERE feed = 'public' GROUP BY permit_id) USING (permit_id)
    WHERE passed > 3 AND status_date - started BETWEEN 31 AND 999 AND (status_date - started) / passed BETWEEN 8 AND 50
) AS was_stored
FROM ({CONTRACTOR_FEATURES_SQL})"""
