"""DuckDB reference queries for the exact (non-approximate) diagnostic jobs, using the default rules."""

from ridgebeam.plans.contractors_sql import MODEL_INPUTS_SQL
from ridgebeam.plans.permits_sql import PERMIT_PERFORMANCE_SQL

INPUT_LABEL_CORRELATIONS_SQL = f"""
SELECT feature, count(*) AS contractors, count(*) FILTER (value <> 0) AS nonzero, avg(value) AS mean_value,
       if(count(DISTINCT round(value, 6)) > 1 AND count(DISTINCT round(adu_performance_score, 6)) > 1,
          corr(value, adu_performance_score), NULL) AS correlation
FROM (UNPIVOT (SELECT * EXCLUDE (license_no, in_training, in_scoring) FROM ({MODEL_INPUTS_SQL}) WHERE in_training)
      ON COLUMNS(* EXCLUDE (adu_performance_score)) INTO NAME feature VALUE value)
GROUP BY feature"""

CONVERGED_OUTLIER_BOUNDS_SQL = f"""
WITH RECURSIVE trimming AS (
    SELECT permit_type, is_adu, count(*) AS permit_rows, 0::BIGINT AS passes, list(norm_construction_time) AS kept
    FROM ({PERMIT_PERFORMANCE_SQL}) GROUP BY ALL
    UNION ALL
    SELECT permit_type, is_adu, permit_rows, passes + 1, survivors
    FROM (SELECT *, [pace FOR pace IN kept IF abs(pace - mean) <= 3 * deviation + 1e-9] AS survivors
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM trimming))
    WHERE len(survivors) < len(kept))
SELECT permit_type, is_adu, permit_rows, len(kept) AS kept_rows, passes AS rounds, list_avg(kept) AS mean_kept,
       list_min(kept) AS lowest_kept, list_max(kept) AS highest_kept
FROM trimming
QUALIFY passes = max(passes) OVER (PARTITION BY permit_type, is_adu)"""
