"""Validation metrics logged with a trained model: feature amplitudes after scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.operators import scaling
from cohortlens.plans.scaling import held_out_rows, training_rows

COHORT = S.COHORT

GRADE4_WRITING = ["ResultatFinal3eEcrire", "RESULTAT_ECRITURE_ETAPE_1_4E_ANNEE", "RESULTAT_ECRITURE_ETAPE_2_4E_ANNEE"]


def _scaled_test_rows(spark: SparkSession, root: str, features: list[str]) -> DataFrame:
    params = scaling.fit_scaler(training_rows(spark, root), features, COHORT)
    return scaling.apply_scaler(held_out_rows(spark, root), params, features, COHORT, [*COHORT])


def max_amplitude_feature(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort, the scaled feature whose largest absolute value over the test rows
    is the highest (ties to the first name in alphabetical order), with that value.

    A feature far outside [-1, 1] after robust scaling points to test values
    outside the training range. One aggregate over the scaled rows.
    """
    feats = S.GRADE4_SCALED_FEATURES
    scaled = _scaled_test_rows(spark, root, feats)
    wide = scaled.groupBy(*COHORT).agg(*[F.max(F.abs(f)).alias(f) for f in feats])
    items = F.array(*[F.struct(F.col(f).alias("amplitude"), F.lit(f).alias("feature")) for f in feats])
    present = F.filter(items, lambda x: x["amplitude"].isNotNull())
    top = F.array_max(F.transform(present, lambda x: x["amplitude"]))
    first = F.array_min(F.transform(F.filter(present, lambda x: x["amplitude"] == top), lambda x: x["feature"]))
    return wide.select(*COHORT, first.alias("feature"), top.alias("amplitude"))


def writing_features_all_negative(spark: SparkSession, root: str) -> DataFrame:
    """Flags cohorts whose scaled writing marks (grade 3 final, terms 1 and 2) are
    all below zero on the test rows: every test pupil writes below the
    training median, a warning logged with the model."""
    scaled = _scaled_test_rows(spark, root, GRADE4_WRITING)
    vals = F.array(*[F.col(f) for f in GRADE4_WRITING])
    present = F.filter(vals, lambda x: x.isNotNull())
    per_row = scaled.select(*COHORT, F.size(present).alias("_n"),
                            F.size(F.filter(present, lambda x: x < 0)).alias("_neg"))
    out = per_row.groupBy(*COHORT).agg(F.sum("_n").cast("long").alias("n_values"),
                                        F.sum("_neg").cast("long").alias("n_negative"))
    return out.withColumn("all_negative", (F.col("n_values") > 0) & (F.col("n_negative") == F.col("n_values")))
