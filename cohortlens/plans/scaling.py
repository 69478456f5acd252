"""Scaler jobs on grade 4 marks and absences: fit on history rows, scale test rows, undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.operators import scaling
from cohortlens.sources.tables import load

COHORT = S.COHORT
FEATURES = S.GRADE4_SCALED_FEATURES


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct history rows (no row kind): the rows a scaler is fitted on."""
    return load(spark, root, "pupils_g4").dropDuplicates().where(F.col(S.DATASET_KIND).isNull())


def held_out_rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "pupils_g4").where(F.col(S.DATASET_KIND) == S.KIND_TEST)


def fit_robust_scaler(spark: SparkSession, root: str,
                      quantile_range: tuple[float, float] = (0.0, 100.0)) -> DataFrame:
    """Median centre and quantile-range scale per cohort and feature."""
    p = scaling.fit_scaler(training_rows(spark, root), FEATURES, COHORT, quantile_range)
    return p.select(*COHORT, "feature", "center", "scale")


def approx_scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile scaling from approximate quantiles, with the exact value count."""
    p = scaling.fit_scaler(training_rows(spark, root), FEATURES, COHORT, (25.0, 75.0), approx=True)
    return p.select(*COHORT, "feature", "n_values",
                    F.when(F.col("n_values") > 0, F.col("center")).alias("center"),
                    F.when(F.col("n_values") > 0, F.col("scale")).alias("scale"))


def apply_robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scaled with their cohort's parameters; pupil and cohort keys first."""
    params = fit_robust_scaler(spark, root)
    return scaling.apply_scaler(held_out_rows(spark, root), params, FEATURES, COHORT, ["Fiche", *COHORT])


def invert_robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """The scaled test rows brought back to raw marks and counts."""
    params = fit_robust_scaler(spark, root)
    scaled = scaling.apply_scaler(held_out_rows(spark, root), params, FEATURES, COHORT, ["Fiche", *COHORT])
    return scaling.invert_scaler(scaled, params, FEATURES, COHORT, ["Fiche", *COHORT])
