"""Streaming jobs over the score deliveries table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.functions import nan_to_null
from cohortlens.operators.scores import consistent_labels
from cohortlens.session import cut_lineage, new_run_dir
from cohortlens.sources.tables import load
from cohortlens.streaming import scores as ST


def score_table(root: str) -> str:
    """The table as a pattern: Spark streams a single file only if a pattern names it, and a folder either way."""
    return os.path.join(root, "{model_scores.parquet}")


def late_score_deliveries(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Deliveries, late deliveries and missing receipts per method and scoring day,
    computed by streaming the score table."""
    work = work or new_run_dir(spark, "late_deliveries")
    return ST.run_late_deliveries(spark, score_table(root), os.path.join(work, "checkpoint"),
                                  os.path.join(work, "counts"))


def grade4_test_labels(spark: SparkSession, root: str) -> DataFrame:
    rows = load(spark, root, "pupils_g4").where(F.col(S.DATASET_KIND) == S.KIND_TEST).select(
        F.lit(S.GRADE4).alias("sujet"), *S.COHORT, "Fiche", nan_to_null(S.LABEL).alias("label"))
    rows = rows.where(F.col("label").isin(0.0, 1.0))
    return consistent_labels(rows, ["sujet", *S.COHORT, "Fiche"])


def score_stream_confusion(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running confusion counts per method and grade 4 cohort over streamed score deliveries."""
    work = work or new_run_dir(spark, "score_confusion")
    labels = cut_lineage(grade4_test_labels(spark, root))
    counts = ST.run_score_confusion(spark, score_table(root), labels,
                                    os.path.join(work, "checkpoint"), os.path.join(work, "counts"))
    return counts.select(*ST.COUNT_KEY, "tn", "fp", "fn", "tp")
