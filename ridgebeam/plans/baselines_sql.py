"""DuckDB reference queries for the holdout and baseline jobs, using the default settings."""

from ridgebeam.plans.contractors_sql import MODEL_INPUTS_SQL

_WITH_SPLITS = f"""
WITH assigned AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY rep ORDER BY md5(concat_ws(':', 42, rep, license_no)), license_no)
              <= ceil(count(*) OVER (PARTITION BY rep) / 5) AS is_test
    FROM (SELECT unnest(range(100)) AS rep, * FROM ({MODEL_INPUTS_SQL}) WHERE in_training))"""

_TEST_ROWS_SQL = """
SELECT *, row_number() OVER (PARTITION BY rep ORDER BY round(adu_performance_score, 6), license_no) AS true_rank
FROM assigned WHERE is_test"""

_RANKINGS_SQL = " UNION ALL ".join(
    f"""(SELECT rep, '{ranker}' AS ranker,
                row_number() OVER (PARTITION BY rep ORDER BY round({column}, 6) {direction}, license_no) AS rank,
                license_no, {column} AS ranked_value, (true_rank <= 10)::INT AS hit
         FROM ({_TEST_ROWS_SQL}) QUALIFY rank <= 10)"""
    for ranker, column, direction in (
        ("experience", "experience", "DESC"),
        ("project_count", "non_adu_proj_count", "DESC"),
        ("slowest_first", "avg_construction_time", "DESC"),
        ("fastest_first", "avg_construction_time", "ASC"),
        ("track_record", "w_avg_time_per_insp", "ASC"),
    )
)

HOLDOUT_SPLITS_SQL = f"{_WITH_SPLITS} SELECT rep, license_no, is_test FROM assigned"

HOLDOUT_TOP_TEN_SQL = f"""{_WITH_SPLITS}
SELECT rep, true_rank AS rank, license_no, adu_performance_score FROM ({_TEST_ROWS_SQL}) WHERE true_rank <= 10"""

BASELINE_RANKINGS_SQL = f"{_WITH_SPLITS} SELECT * EXCLUDE (hit) FROM ({_RANKINGS_SQL})"

BASELINE_AVERAGE_PRECISION_SQL = f"""{_WITH_SPLITS}
SELECT rep, ranker, sum(hit)::BIGINT AS hits, sum(hit * hits_so_far / rank) / 10 AS ap
FROM (SELECT *, sum(hit) OVER (PARTITION BY rep, ranker ORDER BY rank) AS hits_so_far FROM ({_RANKINGS_SQL}))
GROUP BY rep, ranker"""

BASELINE_MEAN_AVERAGE_PRECISION_SQL = f"""
SELECT ranker, count(*) AS splits, avg(ap) AS mean_ap, min(ap) AS min_ap, max(ap) AS max_ap,
       row_number() OVER (ORDER BY round(avg(ap), 9) DESC, ranker) AS rank
FROM ({BASELINE_AVERAGE_PRECISION_SQL})
GROUP BY ranker"""

MEAN_BASELINE_RMSE_SQL = f"""{_WITH_SPLITS}
SELECT rep, n_train, count(*) AS n_test, train_mean,
       sqrt(avg(pow(adu_performance_score - train_mean, 2))) AS baseline_rmse
FROM assigned
JOIN (SELECT rep, count(*) AS n_train, avg(adu_performance_score) AS train_mean
      FROM assigned WHERE NOT is_test GROUP BY rep) USING (rep)
WHERE is_test
GROUP BY rep, n_train, train_mean"""

TRACK_RECORD_RMSE_SQL = f"""{_WITH_SPLITS}
SELECT is_test, count(*) AS splits, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse
FROM (SELECT is_test, sqrt(avg(pow(w_avg_time_per_insp - adu_performance_score, 2))) AS rmse
      FROM assigned GROUP BY rep, is_test)
GROUP BY is_test"""
