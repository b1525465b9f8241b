"""Jobs whose result SQL can state, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pageloom.plans import digits, labels, pages, reports, scalars, scores
from tests.helpers import duck, same_rows

CASES = [
    ("load_sponsored_labels", labels.load_sponsored_labels, labels.VALID_LABELS_SQL),
    ("dedupe_labels", labels.dedupe_labels, labels.DEDUPED_LABELS_SQL),
    ("stratified_sample", labels.stratified_sample, labels.STRATIFIED_SAMPLE_SQL),
    ("train_test_split", labels.train_test_split, labels.TRAIN_TEST_SPLIT_SQL),
    ("kfold", labels.kfold, labels.KFOLD_SQL),
    ("stratified_kfold", labels.stratified_kfold, labels.STRATIFIED_KFOLD_SQL),
    ("stratified_sample_exact", labels.stratified_sample_exact, labels.STRATIFIED_SAMPLE_EXACT_SQL),
    ("label_index_map", labels.label_index_map, labels.LABEL_INDEX_MAP_SQL),
    ("class_balance", labels.class_balance, labels.CLASS_BALANCE_SQL),
    ("accuracy", scores.accuracy, scores.ACCURACY_SQL),
    ("confusion_matrix", scores.confusion_matrix, scores.CONFUSION_SQL),
    ("precision_recall_f", scores.precision_recall_f, scores.PRECISION_RECALL_SQL),
    ("jaccard", scores.jaccard, scores.JACCARD_SQL),
    ("threshold_curve", scores.threshold_curve, scores.THRESHOLD_CURVE_SQL),
    ("area_under_pr", scores.area_under_pr, scores.AREA_UNDER_PR_SQL),
    ("average_precision", scores.average_precision, scores.AVERAGE_PRECISION_SQL),
    ("area_under_roc", scores.area_under_roc, scores.AREA_UNDER_ROC_SQL),
    ("log_loss", scores.log_loss, scores.LOG_LOSS_SQL),
    ("mean_squared_error", scores.mean_squared_error, scores.MEAN_SQUARED_ERROR_SQL),
    ("restart_replay_dedup", scalars.restart_replay_dedup, scalars.RESTART_REPLAY_DEDUP_SQL),
    ("training_curve_summary", scalars.training_curve_summary, scalars.TRAINING_CURVE_SUMMARY_SQL),
    ("best_step_per_run", scalars.best_step_per_run, scalars.BEST_STEP_PER_RUN_SQL),
    ("diverged_runs", scalars.diverged_runs, scalars.DIVERGED_RUNS_SQL),
    ("digit_input_validation", digits.digit_input_validation, digits.DIGIT_INPUT_VALIDATION_SQL),
    ("value_histogram", digits.value_histogram, digits.VALUE_HISTOGRAM_SQL),
    ("one_hot_labels", digits.one_hot_labels, digits.ONE_HOT_LABELS_SQL),
    ("scale_rows", digits.scale_rows, digits.SCALE_ROWS_SQL),
    ("categorical_slots", digits.categorical_slots, digits.CATEGORICAL_SLOTS_SQL),
    ("digit_forward_pass", digits.digit_forward_pass, digits.LOGITS_SQL),
    ("softmax_metrics", digits.softmax_metrics, digits.SOFTMAX_METRICS_SQL),
    ("multiclass_metrics", digits.multiclass_metrics, digits.MULTICLASS_METRICS_SQL),
    ("raw_page_validation", pages.raw_page_validation, pages.RAW_PAGE_VALIDATION_SQL),
    ("sponsored_share_by_bucket", reports.sponsored_share_by_bucket, reports.SPONSORED_SHARE_BY_BUCKET_SQL),
    ("label_drift_by_month", reports.label_drift_by_month, reports.LABEL_DRIFT_BY_MONTH_SQL),
    ("model_run_comparison", scores.model_run_comparison, scores.MODEL_RUN_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir, sql)
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"
