"""Cohorts still to predict are scored once, and the plan then counts them as done."""

from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.operators import metrics
from cohortlens.sources.tables import load


def test_running_sums_split_close_values(spark):
    df = spark.range(1, 2001).select((F.col("id") % 2).alias("g"), (F.col("id") / 1e7).alias("v"), F.lit(1).alias("n"))
    got = metrics.descending_running_sums(df, ["g"], "v", ["n"], slices=16)
    assert got.where(F.col("cum_n") != F.floor((2000 - F.round(F.col("v") * 1e7)) / 2) + 1).count() == 0
    assert got.count() == 2000
