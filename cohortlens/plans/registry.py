"""Names of the jobs that take (session, data folder), for the command line and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import evaluation, hygiene, operations, scaling, storage, streams, validation

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "confusion_matrix": evaluation.confusion_matrix,
    "binary_metrics": evaluation.binary_metrics,
    "threshold_sweep": evaluation.threshold_sweep,
    "target_bands": evaluation.target_bands,
    "best_threshold": evaluation.best_threshold,
    "threshold_report": evaluation.threshold_report,
    "safe_percent": evaluation.safe_percent_by_cohort,
    "model_quality_gate": evaluation.model_quality_gate,
    "fairness_report": evaluation.fairness_report,
    "average_precision_by_cohort": evaluation.average_precision_by_cohort,
    "zone_recall_total": evaluation.zone_recall_total,
    "classify_at_threshold": evaluation.classify_at_threshold,
    "band_marks": evaluation.band_marks,
    "mark_for_moment": evaluation.mark_for_moment,
    "assign_risk_zones": evaluation.assign_risk_zones,
    "risk_category_distribution": evaluation.risk_category_distribution,
    "silent_failures_list": evaluation.silent_failures_list,
    "zone_recall_report": evaluation.zone_recall_report_rows,
    "evaluate_cohort_model": evaluation.evaluate_cohort_model,
    "evaluate_grade6_cohorts": evaluation.evaluate_grade6_cohorts,
    "fit_robust_scaler": scaling.fit_robust_scaler,
    "approx_scaler_fit": scaling.approx_scaler_fit,
    "apply_robust_scaler": scaling.apply_robust_scaler,
    "invert_robust_scaler": scaling.invert_robust_scaler,
    "nan_to_null": hygiene.nan_to_null,
    "conform_to_contract": hygiene.conform_to_contract,
    "legacy_column_names": hygiene.legacy_column_names,
    "split_label_columns": hygiene.split_label_columns,
    "null_counts_by_cohort": hygiene.null_counts_by_cohort,
    "mark_range_quarantine": hygiene.mark_range_quarantine,
    "duplicate_pupil_rows": hygiene.duplicate_pupil_rows,
    "label_consistency_check": hygiene.label_consistency_check,
    "failure_rate_by_cohort": hygiene.failure_rate_by_cohort,
    "approx_distinct_pupils": hygiene.approx_distinct_pupils,
    "feature_profile": hygiene.feature_profile,
    "feature_correlation_matrix": hygiene.feature_correlation_matrix,
    "read_client_config": operations.read_client_config,
    "attach_client_config": operations.attach_client_config,
    "default_prediction_dates": operations.default_prediction_dates,
    "config_coverage_report": operations.config_coverage_report,
    "pending_ingest_cohorts": operations.pending_ingest_cohorts,
    "pending_train_cohorts": operations.pending_train_cohorts,
    "plan_status_summary": operations.plan_status_summary,
    "latest_score_per_pupil": operations.latest_score_per_pupil,
    "align_scores_with_labels": operations.align_scores_with_labels,
    "method_metrics_comparison": operations.method_metrics_comparison,
    "school_year_of_date": operations.school_year_of_date,
    "score_with_model": operations.score_with_model,
    "register_dataset_version": storage.register_dataset_version,
    "save_scaler_params": storage.save_scaler_params,
    "write_predictions_table": storage.write_predictions_table,
    "write_grade4_results_legacy": storage.write_grade4_results_legacy,
    "split_train_test": storage.split_train_test,
    "late_score_deliveries": streams.late_score_deliveries,
    "score_stream_confusion": streams.score_stream_confusion,
    "max_amplitude_feature": validation.max_amplitude_feature,
    "writing_features_all_negative": validation.writing_features_all_negative,
}
