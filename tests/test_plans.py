"""Physical plan checks: one scan for the sweep, no Python evaluation in the
evaluation jobs, and small sides broadcast once their size is known."""

import pytest
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.operators import config as C
from cohortlens.operators import scaling
from cohortlens.plans import evaluation, operations
from cohortlens.plans.scaling import held_out_rows, training_rows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, run=False):
    if run:
        df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["threshold_sweep", "evaluate_cohort_model", "zone_recall_report_rows",
                                 "fairness_report", "binary_metrics"])
def test_no_python_in_evaluation(spark, job):
    text = plan_text(getattr(evaluation, job)(spark, data_dir("0.001")))
    assert not any(n in text for n in PYTHON_NODES)


def test_sweep_reads_the_table_once(spark):
    text = plan_text(evaluation.threshold_sweep(spark, data_dir("0.001")))
    assert text.count("FileScan parquet") == 1
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_small_sides_are_broadcast_at_run_time(spark):
    root = data_dir("0.001")
    params = scaling.fit_scaler(training_rows(spark, root), S.GRADE4_SCALED_FEATURES, S.COHORT)
    scaled = scaling.apply_scaler(held_out_rows(spark, root), params, S.GRADE4_SCALED_FEATURES, S.COHORT)
    assert "BroadcastHashJoin" in plan_text(scaled, run=True)
    cohorts = operations.load(spark, root, "pupils_g4").select("IdClient", "AnneePrediction").distinct()
    attached = C.attach_config(cohorts.where(F.col("IdClient").isNotNull()),
                               operations.read_client_config(spark, root))
    assert "BroadcastHashJoin" in plan_text(attached, run=True)
