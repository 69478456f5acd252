"""Model score deliveries: latest score per pupil, alignment with labels and
comparison of scoring methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import nan_to_null
from cohortlens.operators.joins import null_safe_join
from cohortlens.operators.metrics import metric_columns

PUPIL = ["sujet", "Organisme", "AnneePrediction", "Precision", "Fiche"]


def latest_scores(scores: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the delivery with the latest scored_at, ties to the highest score_id,
    with ``n_deliveries`` distinct score ids. Copies of a delivery count once.

    One aggregate with a struct maximum: partial results combine map-side, so a
    re-scored pupil costs no window and no sort.
    """
    best = F.max(F.struct("scored_at", "score_id", "run_no", "PredictionProbabilite"))
    out = scores.groupBy(*key).agg(best.alias("_b"), F.count_distinct("score_id").alias("n_deliveries"))
    return out.select(*key, F.col("_b.score_id").alias("score_id"), F.col("_b.run_no").alias("run_no"),
                      F.col("_b.scored_at").alias("scored_at"),
                      nan_to_null(F.col("_b.PredictionProbabilite")).alias("probability"), "n_deliveries")


def consistent_labels(rows: DataFrame, key: Sequence[str], label: str = "label") -> DataFrame:
    """Distinct (key, label) pairs, dropping keys seen with two different labels."""
    out = rows.groupBy(*key).agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    return out.where(F.col("_lo") == F.col("_hi")).select(*key, F.col("_lo").alias(label))


def scored_confusion(scored: DataFrame, by: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp of labelled scores per group, failure iff probability > threshold."""
    p = F.col("probability") > F.lit(float(threshold))
    y = F.col("label")
    return scored.groupBy(*by).agg(
        F.count_if((y == 0) & ~p).alias("tn"), F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"), F.count_if((y == 1) & p).alias("tp"))


def with_fnr_mcc(counts: DataFrame) -> DataFrame:
    m = metric_columns()
    return counts.withColumns({"fnr": m["fnr"], "mcc": m["mcc"]})


def align(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer match on ``key``, null-safe; marks which side each row came from."""
    return null_safe_join(left.withColumn("has_label", F.lit(True)),
                          right.withColumn("has_score", F.lit(True)), key, "full").withColumns({
        "has_label": F.coalesce(F.col("has_label"), F.lit(False)),
        "has_score": F.coalesce(F.col("has_score"), F.lit(False))})
