"""Inputs that tables at rest seldom show: other file layouts, second batches, constant columns, odd cohort files."""

import os

import pytest
from tests.conftest import data_dir
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.operators import profile
from cohortlens.plans import evaluation, streams
from cohortlens.sources import results
from cohortlens.sources.tables import load


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def part_files(spark, tmp_path_factory):
    """The score and pupil tables as folders of part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("model_scores", "pupils_g4"):
        load(spark, data_dir("0.001"), name).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", [streams.late_score_deliveries, streams.score_stream_confusion])
def test_score_streams_read_single_files_and_folders(spark, part_files, job):
    single, folder = rows_of(job(spark, data_dir("0.001"))), rows_of(job(spark, part_files))
    assert single == folder and single


def test_second_batch_is_added_and_a_repeated_one_is_not(spark, tmp_path):
    rows = load(spark, data_dir("0.001"), "pupils_g6")
    years = [r[0] for r in rows.select("AnneePrediction").distinct().orderBy("AnneePrediction").limit(2).collect()]
    batches = [rows.where(F.col("AnneePrediction") == y) for y in years]
    for batch in (*batches, batches[0]):
        results.append_batch(batch, str(tmp_path / "results"), None, S.GRADE6_RESULT_SCHEMA)
    stored = results.read_results(spark, str(tmp_path / "results"), S.GRADE6_RESULT_SCHEMA)
    assert stored.count() == sum(b.count() for b in batches)


def test_correlation_with_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 2.0), (1, 2.0, 5.0, 4.0), (1, None, 6.0, 1.0)], "g int, a double, b double, c double")
    got = {(r["var_a"], r["var_b"]): (r["n"], r["correlation"]) for r in profile.correlation_matrix(df, ["a", "b", "c"], ["g"]).collect()}
    assert got["a", "b"] == (2, None) and got["a", "c"] == (2, pytest.approx(1.0))


def test_recall_total_keeps_organisations_without_failures(spark, tmp_path):
    pupils = load(spark, data_dir("0.001"), "pupils_g4")
    organisation = evaluation.zone_recall_total(spark, data_dir("0.001")).where("actual > 0 and not is_total").first()["Organisme"]
    passed = F.when(F.col("Organisme") == organisation, F.lit(0.0)).otherwise(F.col(S.LABEL))
    pupils.withColumn(S.LABEL, passed).write.parquet(str(tmp_path / "pupils_g4.parquet"))
    row = evaluation.zone_recall_total(spark, str(tmp_path)).where(F.col("Organisme") == organisation).first()
    assert (row["actual"], row["predicted"], row["percent"]) == (0, 0, 0.0)


def test_cohorts_rejected_from_the_zone_report_are_stored(spark, tmp_path):
    report = evaluation.zone_recall_report_rows(spark, data_dir("0.001"), str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() > 0 and rejected.where("n_null_marks = 0").count() == 0
    assert report.join(rejected, S.COHORT).count() == 0
