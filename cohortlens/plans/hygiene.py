"""Data hygiene jobs on the pupil tables: NaN handling, contracts, checks and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.functions import nan_to_null as nan_to_null_col
from cohortlens.operators import cleaning, profile
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import load

COHORT = S.COHORT


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every grade 4 row with its floating NaN values turned into nulls."""
    return cleaning.nan_to_null(load(spark, root, "pupils_g4"))


def conform_to_contract(spark: SparkSession, root: str) -> DataFrame:
    """Grade 6 rows projected to the 173-column results contract (values unchanged)."""
    return cleaning.conform(load(spark, root, "pupils_g6"), S.GRADE6_RESULT_SCHEMA)


def legacy_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Grade 4 rows with the twelve legacy column names of the results table."""
    return cleaning.rename(load(spark, root, "pupils_g4"), S.GRADE4_LEGACY_NAMES)


FEATURE_DROP = [S.LABEL_ORIGINAL, S.PREDICTION, S.PROBABILITY]


def write_label_split(df: DataFrame, out: str) -> tuple[str, str]:
    """Writes the feature part and the label part of a pupil table under ``out``."""
    features, labels = cleaning.split_label(df, S.ROW_KEY, S.LABEL, FEATURE_DROP)
    paths = os.path.join(out, "features"), os.path.join(out, "label")
    features.write.parquet(paths[0])
    labels.write.parquet(paths[1])
    return paths


def split_label_columns(spark: SparkSession, root: str) -> DataFrame:
    """Writes the grade 4 feature and label parts; returns the stored label part."""
    out = new_run_dir(spark, "label_split")
    _, labels = write_label_split(load(spark, root, "pupils_g4"), out)
    return spark.read.parquet(labels)


def null_counts_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null or NaN) of all 38 grade 4 columns per cohort."""
    df = load(spark, root, "pupils_g4")
    return cleaning.null_counts(df, df.columns, COHORT)


GRADE4_MARKS = [*S.GRADE4_MARKS_3E,
                *[c for c, _ in S.GRADE4_TYPES if c.startswith("RESULTAT_")], "ResultatExamen"]


def write_mark_quarantine(df: DataFrame, marks: list[str], out: str) -> str:
    """Writes rows as clean or quarantined (marks NaN or outside 0..100), with the
    offending column names, as one table partitioned by ``quarantined``."""
    flagged = cleaning.with_offending_columns(df, marks)
    flagged = flagged.withColumn("quarantined", F.size("offending_columns") > 0)
    flagged.write.partitionBy("quarantined").parquet(out)
    return out


def mark_range_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Splits grade 4 rows into clean and quarantined rows; counts them per cohort."""
    out = write_mark_quarantine(load(spark, root, "pupils_g4"), GRADE4_MARKS,
                                new_run_dir(spark, "mark_quarantine"))
    stored = spark.read.schema(T.StructType([
        *[T.StructField(c, T.StringType()) for c in COHORT],
        T.StructField("quarantined", T.BooleanType())])).parquet(out)
    return stored.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("quarantined")).alias("n_clean"),
        F.count_if(F.col("quarantined")).alias("n_quarantined"))


def duplicate_pupil_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and conflicting versions of a pupil record per cohort."""
    return cleaning.duplicate_report(load(spark, root, "pupils_g4"), S.ROW_KEY, COHORT)


def _checked_label_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table, subject, result in (("pupils_g4", S.GRADE4, "ResultatExamen"),
                                   ("pupils_g6", S.GRADE6, "ResExamen")):
        df = load(spark, root, table)
        parts.append(df.select(
            F.lit(subject).alias("sujet"), *COHORT, "Fiche",
            nan_to_null_col(S.LABEL).alias("label"), nan_to_null_col(result).alias("exam_result"),
            nan_to_null_col("NotePassageExamenEcriture").alias("pass_mark"),
            nan_to_null_col(S.LABEL_ORIGINAL).alias("label_original")))
    rows = parts[0].unionByName(parts[1])
    checked = rows.where(F.col("label").isNotNull() & F.col("exam_result").isNotNull()
                         & F.col("pass_mark").isNotNull())
    failed = F.col("exam_result") < F.col("pass_mark")
    consistent = ((F.col("label") == 1) & failed) | ((F.col("label") == 0) & ~failed)
    return checked.withColumns({
        "consistent": consistent,
        "label_changed": F.coalesce(F.col("label") != F.col("label_original"), F.lit(False))})


def label_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks the label against exam result and pass mark; quarantines the rows that disagree."""
    rows = _checked_label_rows(spark, root)
    out = new_run_dir(spark, "label_quarantine")
    rows.where(~F.col("consistent")).drop("consistent").write.parquet(out)
    return rows.groupBy("sujet", "AnneePrediction").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(~F.col("consistent")).alias("n_inconsistent"),
        F.count_if(F.col("label_changed")).alias("n_label_changed"))


def failure_rate_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Real failure count and rate per subject, cohort and school year of the row."""
    parts = []
    for table, subject in (("pupils_g4", S.GRADE4), ("pupils_g6", S.GRADE6)):
        df = load(spark, root, table).dropDuplicates()
        parts.append(df.select(F.lit(subject).alias("sujet"), *COHORT, "Annee", "Fiche",
                               nan_to_null_col(S.LABEL).alias("label")))
    rows = parts[0].unionByName(parts[1])
    out = rows.groupBy("sujet", *COHORT, "Annee").agg(
        F.count_distinct("Fiche").alias("n_pupils"),
        F.count_if(F.col("label").isin(0.0, 1.0)).alias("n_labelled"),
        F.count_if(F.col("label") == 1.0).alias("n_failed"))
    return out.withColumn("failure_rate", F.try_divide(F.col("n_failed").cast("double"), F.col("n_labelled")))


def approx_distinct_pupils(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct pupils per organisation and year, both grades."""
    rows = (load(spark, root, "pupils_g4").select("Organisme", "AnneePrediction", "Fiche")
            .unionByName(load(spark, root, "pupils_g6").select("Organisme", "AnneePrediction", "Fiche")))
    return rows.groupBy("Organisme", "AnneePrediction").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("Fiche", rsd).cast("double").alias("approx_pupils"))


PROFILE_EXCLUDE = {S.LABEL, S.LABEL_ORIGINAL, S.PREDICTION, S.PROBABILITY}


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and box-plot quartiles of every numeric grade 4 feature per cohort."""
    df = load(spark, root, "pupils_g4").dropDuplicates()
    features = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.LongType)) and f.name not in PROFILE_EXCLUDE]
    return profile.feature_profile(df, features, COHORT)


CORRELATION_VARIABLES = [*S.GRADE4_MARKS_3E, *S.GRADE4_ABSENCES_3E, S.LABEL]


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between marks, absences and the label, per prediction year."""
    df = load(spark, root, "pupils_g4").dropDuplicates().where(nan_to_null_col(S.LABEL).isin(0.0, 1.0))
    return profile.correlation_matrix(df, CORRELATION_VARIABLES, ["AnneePrediction"])
