"""Check that every job expressible in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from ridgebeam.plans import (
    baselines,
    baselines_sql,
    contractors,
    contractors_sql,
    deliveries,
    deliveries_sql,
    diagnostics,
    diagnostics_sql,
    permits,
    permits_sql,
    validation,
    validation_sql,
    worklists,
    worklists_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    permits.eligible_permits: permits_sql.ELIGIBLE_PERMITS_SQL,
    permits.adu_candidates: permits_sql.ADU_CANDIDATES_SQL,
    permits.adu_permit_tags: permits_sql.ADU_PERMIT_TAGS_SQL,
    permits.adu_descriptions: permits_sql.ADU_DESCRIPTIONS_SQL,
    permits.adu_tag_audit: permits_sql.ADU_TAG_AUDIT_SQL,
    permits.unified_inspections: permits_sql.UNIFIED_INSPECTIONS_SQL,
    permits.first_inspection: permits_sql.FIRST_INSPECTION_SQL,
    permits.inspection_summary: permits_sql.INSPECTION_SUMMARY_SQL,
    permits.inspection_feed_overlap: permits_sql.INSPECTION_FEED_OVERLAP_SQL,
    permits.permit_performance: permits_sql.PERMIT_PERFORMANCE_SQL,
    permits.permit_facts: permits_sql.PERMIT_FACTS_SQL,
    permits.freshness_weights: permits_sql.FRESHNESS_WEIGHTS_SQL,
    permits.permit_funnel: permits_sql.PERMIT_FUNNEL_SQL,
    contractors.adu_builder_scores: contractors_sql.ADU_BUILDER_SCORES_SQL,
    contractors.non_adu_track_record: contractors_sql.NON_ADU_TRACK_RECORD_SQL,
    contractors.yearly_activity: contractors_sql.YEARLY_ACTIVITY_SQL,
    contractors.contractor_portfolio: contractors_sql.CONTRACTOR_PORTFOLIO_SQL,
    contractors.first_profiles: contractors_sql.FIRST_PROFILES_SQL,
    contractors.profile_counts: contractors_sql.PROFILE_COUNTS_SQL,
    contractors.contractor_features: contractors_sql.CONTRACTOR_FEATURES_SQL,
    contractors.builder_permit_detail: contractors_sql.BUILDER_PERMIT_DETAIL_SQL,
    contractors.scoring_cohort: contractors_sql.SCORING_COHORT_SQL,
    contractors.training_cohort_export: contractors_sql.TRAINING_COHORT_EXPORT_SQL,
    contractors.model_inputs: contractors_sql.MODEL_INPUTS_SQL,
    contractors.non_adu_model_inputs: contractors_sql.NON_ADU_MODEL_INPUTS_SQL,
    contractors.cohort_coverage: contractors_sql.COHORT_COVERAGE_SQL,
    worklists.permit_page_worklist: worklists_sql.PERMIT_PAGE_WORKLIST_SQL,
    worklists.builder_permit_worklist: worklists_sql.BUILDER_PERMIT_WORKLIST_SQL,
    worklists.listing_links: worklists_sql.LISTING_LINKS_SQL,
    baselines.holdout_splits: baselines_sql.HOLDOUT_SPLITS_SQL,
    baselines.holdout_top_ten: baselines_sql.HOLDOUT_TOP_TEN_SQL,
    baselines.baseline_rankings: baselines_sql.BASELINE_RANKINGS_SQL,
    baselines.baseline_average_precision: baselines_sql.BASELINE_AVERAGE_PRECISION_SQL,
    baselines.baseline_mean_average_precision: baselines_sql.BASELINE_MEAN_AVERAGE_PRECISION_SQL,
    baselines.mean_baseline_rmse: baselines_sql.MEAN_BASELINE_RMSE_SQL,
    baselines.track_record_rmse: baselines_sql.TRACK_RECORD_RMSE_SQL,
    diagnostics.converged_outlier_bounds: diagnostics_sql.CONVERGED_OUTLIER_BOUNDS_SQL,
    diagnostics.input_label_correlations: diagnostics_sql.INPUT_LABEL_CORRELATIONS_SQL,
    validation.input_validation_report: validation_sql.INPUT_VALIDATION_REPORT_SQL,
    deliveries.upsert_inspection_summary: deliveries_sql.UPSERTED_INSPECTION_SUMMARY_SQL,
    deliveries.refresh_contractor_features: deliveries_sql.REFRESHED_CONTRACTOR_FEATURES_SQL,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, input_dir), input_dir, SQL_BY_JOB[job])
