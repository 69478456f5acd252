"""Operational jobs: client configuration, the run plan and model score deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.functions import logistic, nan_to_null, school_year
from cohortlens.operators import config as C
from cohortlens.operators import plan as P
from cohortlens.operators import scores as R
from cohortlens.sources.config import read_config
from cohortlens.sources.tables import load

COHORT = S.COHORT


def read_client_config(spark: SparkSession, root: str, client: str | None = None,
                       year: str | None = None) -> DataFrame:
    """The client configuration with its eight typed columns, optionally for one client and year."""
    return read_config(spark, os.path.join(root, "client_config.parquet"), client=client, year=year)


def attach_client_config(spark: SparkSession, root: str) -> DataFrame:
    """Every (client, prediction year) of grade 4 with its configuration or the defaults."""
    cohorts = (load(spark, root, "pupils_g4").where(F.col("IdClient").isNotNull())
               .select("IdClient", "AnneePrediction").distinct())
    return C.attach_config(cohorts, read_client_config(spark, root))


def default_prediction_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three planned prediction dates of each configuration row, defaults filled in."""
    cfg = read_client_config(spark, root).where(F.col("Annee").rlike("^[0-9]{4}$"))
    return C.with_default_dates(cfg).select("IdClient", "Annee", "date_1", "date_2", "date_3", "n_defaulted")


def config_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Client and year pairs of the pupil data on default, single or conflicting configuration."""
    rows = (load(spark, root, "pupils_g4").select("IdClient", "AnneePrediction")
            .unionByName(load(spark, root, "pupils_g6").select("IdClient", "AnneePrediction"))
            .where(F.col("IdClient").isNotNull()))
    pairs = rows.groupBy("IdClient", "AnneePrediction").agg(F.count(F.lit(1)).alias("n_pupil_rows"))
    return C.config_coverage(pairs, read_client_config(spark, root)).select(
        "IdClient", "AnneePrediction", "n_pupil_rows", "n_config_rows", "status")


def pending_ingest_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts of the run plan whose ingestion still has to run."""
    return P.pending_ingest(load(spark, root, "run_plan"))


def pending_train_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts eligible for training, in normal and in imputation runs."""
    return P.pending_train(load(spark, root, "run_plan"))


def plan_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Progress of the run plan per subject, year and stage states."""
    return P.status_summary(load(spark, root, "run_plan"))


def latest_score_per_pupil(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered score per pupil, cohort and scoring method."""
    return R.latest_scores(load(spark, root, "model_scores"), [*R.PUPIL, "methode"])


def align_scores_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Grade 4 test labels lined up with the latest 'lrw' scores, unmatched rows kept on both sides."""
    key = [*COHORT, "Fiche"]
    labels = (load(spark, root, "pupils_g4").where(F.col(S.DATASET_KIND) == S.KIND_TEST)
              .select(*key, nan_to_null(S.LABEL).alias("label")).distinct())
    scores = load(spark, root, "model_scores").where((F.col("sujet") == S.GRADE4) & (F.col("methode") == "lrw"))
    latest = R.latest_scores(scores, key).select(*key, "probability")
    return R.align(labels, latest, key).select(*key, "label", "probability", "has_label", "has_score")


def _test_labels(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table, subject in (("pupils_g4", S.GRADE4), ("pupils_g6", S.GRADE6)):
        df = load(spark, root, table).where(F.col(S.DATASET_KIND) == S.KIND_TEST)
        parts.append(df.select(F.lit(subject).alias("sujet"), *COHORT, "Fiche",
                               nan_to_null(S.LABEL).alias("label")).where(F.col("label").isin(0.0, 1.0)))
    return R.consistent_labels(parts[0].unionByName(parts[1]), R.PUPIL)


def labelled_latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Latest score per pupil and method in [0, 1], matched with a consistent test label."""
    latest = latest_score_per_pupil(spark, root).where(F.col("probability").between(0.0, 1.0))
    return latest.join(_test_labels(spark, root), R.PUPIL, "inner")


def method_metrics_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, fnr and MCC per subject, scoring method and prediction year."""
    counts = R.scored_confusion(labelled_latest_scores(spark, root), ["sujet", "methode", "AnneePrediction"])
    return R.with_fnr_mcc(counts)


def school_year_of_date(spark: SparkSession, root: str) -> DataFrame:
    """School year of each delivery's scoring time, and whether it is the cohort's year."""
    df = load(spark, root, "model_scores")
    sy = school_year("scored_at")
    return df.select("score_id", "scored_at", sy.alias("school_year"),
                     F.coalesce(sy == F.col("AnneePrediction"), F.lit(False)).alias("matches_cohort"))


# A fixed logistic model of failure risk: intercept and weights per feature.
GIVEN_MODEL_INTERCEPT = 4.0
GIVEN_MODEL_WEIGHTS = {"ResultatFinal3eEcrire": -0.06, "ResultatFinal3eLire": -0.02,
                       "NbAbsencesNonMotivees3e": 0.05}


def score_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of the prediction rows under the given logistic model."""
    df = load(spark, root, "pupils_g4").where(F.col(S.DATASET_KIND) == S.KIND_PREDICTION)
    return df.select("Fiche", *COHORT,
                     logistic(GIVEN_MODEL_INTERCEPT, GIVEN_MODEL_WEIGHTS).alias("probability"))
