"""Exact quantiles by range counts against Spark's percentile."""

import random

from pyspark.sql import functions as F

from cohortlens.operators.quantiles import exact_quantiles
from cohortlens.operators.scaling import fit_scaler

QUANTILES = [0.0, 0.1, 0.25, 0.5, 0.755, 1.0]


def test_equal_to_percentile(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", None]), draw.gauss(0, 1) * 10 ** draw.randint(-5, 200), float(draw.choice([1, 1, 1, 2, 7]))) for _ in range(6000)]
    rows += [("a", None, float("nan"))] * 40 + [("few", 3.5, None), ("few", -1.0, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(6)
    expected = {(r.g, f): r[f] for r in df.withColumn("y", F.nanvl("y", F.lit(None))).groupBy("g").agg(
        *[F.percentile(c, F.array(*map(F.lit, QUANTILES))).alias(c) for c in ("x", "y")]).collect() for f in ("x", "y")}
    got = exact_quantiles(df, ["x", "y"], ["g"], QUANTILES, keep=20).collect()
    assert {(r.g, r.feature): r.quantiles for r in got} == expected


def test_scalers_of_continuous_features(spark):
    df = spark.createDataFrame([(k % 3, float(k) ** 1.5) for k in range(300)] + [(9, 7.0)] * 3 + [(10, None)], "g int, x double")
    same = [sorted(map(tuple, fit_scaler(df, ["x"], ["g"], (25.0, 75.0), continuous=c).collect())) for c in (False, True)]
    assert same[0] == same[1]
