"""Descriptive statistics per group: feature profiles, correlations, distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import nan_to_null


def feature_profile(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Count, missing count, mean, min, quartiles and max per group and feature.

    NaN counts as missing. Quartiles interpolate linearly between order
    statistics; they keep one count per distinct value of a group, which
    suits marks, counts and indicators. One aggregate for all features.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k, f in enumerate(features):
        x = nan_to_null(F.col(f).cast("double"))
        aggs += [F.count(x).alias(f"_n{k}"), F.avg(x).alias(f"_mean{k}"),
                 F.min(x).alias(f"_min{k}"), F.max(x).alias(f"_max{k}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_q{k}")]
    wide = df.groupBy(*by).agg(*aggs)
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"_n{k}").alias("n_values"),
                      (F.col("_rows") - F.col(f"_n{k}")).alias("n_missing"),
                      F.col(f"_mean{k}").alias("mean"), F.col(f"_min{k}").alias("min"),
                      F.col(f"_q{k}")[0].alias("q1"), F.col(f"_q{k}")[1].alias("median"),
                      F.col(f"_q{k}")[2].alias("q3"), F.col(f"_max{k}").alias("max"))
             for k, f in enumerate(features)]
    return wide.select(*by, F.inline(F.array(*items)))


def correlation_matrix(df: DataFrame, variables: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Pearson correlation and pair count for every ordered pair of distinct variables.

    Each pair uses the rows where both values are present (not null, not NaN);
    the coefficient is null below two rows or with a zero variance. One
    aggregate over all unordered pairs; both orders come from it.
    """
    vals = {v: nan_to_null(F.col(v).cast("double")) for v in variables}
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = vals[a].isNotNull() & vals[b].isNotNull()
        x, y = F.when(both, vals[a]), F.when(both, vals[b])
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs += [F.count_if(both).alias(f"_n{k}"), r.alias(f"_r{k}")]
    wide = df.groupBy(*by).agg(*aggs)
    items = []
    for k, (a, b) in enumerate(pairs):
        r = F.col(f"_r{k}")
        r = F.when((F.col(f"_n{k}") >= 2) & ~F.isnan(r), r)
        for x, y in ((a, b), (b, a)):
            items.append(F.struct(F.lit(x).alias("var_a"), F.lit(y).alias("var_b"),
                                  F.col(f"_n{k}").alias("n"), r.alias("correlation")))
    return wide.select(*by, F.inline(F.array(*items)))
