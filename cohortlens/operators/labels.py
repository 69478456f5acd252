"""Cleaning of pupil rows before learning: repeaters left out, missing exam labels imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.functions import nan_to_null
from cohortlens.operators.joins import null_safe_join


def remove_repeaters(rows: DataFrame, by: Sequence[str], repeats: Column | None = None) -> DataFrame:
    """``rows`` without those of a school year in which the pupil repeats the grade.

    ``repeats`` says so where the data hold it. Otherwise a pupil repeats in every
    school year after the first one that the group ``by`` has of them; rows without a year stay.
    """
    if repeats is not None:
        return rows.where(~F.coalesce(repeats, F.lit(False)))
    first = rows.groupBy(*by, "Fiche").agg(F.min("Annee").alias("_first"))
    return null_safe_join(rows, first, [*by, "Fiche"]).where(F.coalesce(F.col("Annee") <= F.col("_first"), F.lit(True))).select(*rows.columns)


def impute_labels(rows: DataFrame, scores: DataFrame, year: str, before: str, threshold: float = 0.5) -> DataFrame:
    """Rows of school year ``year`` without an exam result get the label that the latest earlier prediction gives.

    That is the pupil's score for that year with the latest ``scored_at`` before
    ``before`` (UTC), then the highest id, by any method. ``label_imputed`` marks these rows;
    the label before imputation stays in its own column. Without such a score a row keeps its label.
    """
    pupil = ["Organisme", "Fiche"]
    valid = scores.where((F.col("AnneePrediction") == year) & F.col(S.PROBABILITY).between(0.0, 1.0)
                         & (F.unix_micros("scored_at") < F.unix_micros(F.lit(f"{before} 00:00:00+00:00").cast("timestamp"))))
    latest = valid.groupBy(*pupil).agg(F.max_by(S.PROBABILITY, F.struct("scored_at", "score_id")).alias("_score"))
    missing = (F.col("Annee") == year) & nan_to_null(S.LABEL_ORIGINAL).isNull()
    imputed = F.coalesce(missing & F.col("_score").isNotNull(), F.lit(False))
    joined = null_safe_join(rows, latest, pupil, "left")
    return joined.select(*[F.when(imputed, (F.col("_score") > threshold).cast("double")).otherwise(F.col(c)).alias(c) if c == S.LABEL else c for c in rows.columns],
                         imputed.alias("label_imputed"))
