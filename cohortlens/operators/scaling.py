"""Robust feature scaling per group: fit on training rows, apply, invert.

Parameters are a long table (by..., feature, center, scale). Fitting is one
aggregate over the training rows whatever the number of features; applying
joins the rows with the parameters pivoted to one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import nan_to_null
from cohortlens.operators.joins import null_safe_join
from cohortlens.operators.quantiles import exact_quantiles


def fit_scaler(train: DataFrame, features: Sequence[str], by: Sequence[str],
               quantile_range: tuple[float, float] = (0.0, 100.0),
               approx: bool = False, accuracy: int = 10000, continuous: bool = False) -> DataFrame:
    """center = median, scale = high quantile minus low quantile, per group and feature.

    NaN and null values are skipped; quantiles interpolate linearly between
    order statistics (exact), or are values of the data within a rank error
    of n / accuracy (``approx``). The default range gives max minus min. A
    scale of 0 becomes 1; a feature without values gets null parameters.
    Exact quantiles keep one count per distinct value of a group in a task, which
    suits marks and counts. ``continuous`` finds the same values by range counts,
    for features with many distinct values in large groups.
    """
    lo, hi = quantile_range[0] / 100.0, quantile_range[1] / 100.0
    if continuous:
        q, spread = F.col("quantiles"), F.col("quantiles")[2] - F.col("quantiles")[0]
        return exact_quantiles(train, features, by, [lo, 0.5, hi]).select(
            *by, "feature", "n_values", q[1].alias("center"), F.when(spread == 0, F.lit(1.0)).otherwise(spread).alias("scale"))
    aggs: list[Column] = []
    for k, f in enumerate(features):
        x = nan_to_null(f)
        aggs.append(F.count(x).alias(f"_n{k}"))
        if approx:
            q = F.percentile_approx(x, [lo, 0.5, hi], accuracy)
            aggs += [q[1].alias(f"_c{k}"), q[0].alias(f"_lo{k}"), q[2].alias(f"_hi{k}")]
        else:
            low = F.min(x) if lo == 0.0 else F.percentile(x, F.lit(lo))
            high = F.max(x) if hi == 1.0 else F.percentile(x, F.lit(hi))
            aggs += [F.median(x).alias(f"_c{k}"), low.alias(f"_lo{k}"), high.alias(f"_hi{k}")]
    wide = train.groupBy(*by).agg(*aggs)
    items = []
    for k, f in enumerate(features):
        spread = F.col(f"_hi{k}") - F.col(f"_lo{k}")
        items.append(F.struct(
            F.lit(f).alias("feature"), F.col(f"_n{k}").alias("n_values"),
            F.col(f"_c{k}").cast("double").alias("center"),
            F.when(spread == 0, F.lit(1.0)).otherwise(spread).cast("double").alias("scale")))
    return wide.select(*by, F.inline(F.array(*items)))


def _wide_params(params: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    return params.groupBy(*by).agg(*[
        agg for k, f in enumerate(features) for agg in (
            F.max(F.when(F.col("feature") == f, F.col("center"))).alias(f"_c{k}"),
            F.max(F.when(F.col("feature") == f, F.col("scale"))).alias(f"_s{k}"))])


def _transform(df: DataFrame, params: DataFrame, features: Sequence[str], by: Sequence[str],
               passthrough: Sequence[str] | None, forward: bool) -> DataFrame:
    keep = [c for c in df.columns if c not in features] if passthrough is None else list(passthrough)
    joined = null_safe_join(df.select(*keep, *features), _wide_params(params, features, by), by, "left")
    out = []
    for k, f in enumerate(features):
        x, c, s = nan_to_null(f), F.col(f"_c{k}"), F.col(f"_s{k}")
        out.append(((x - c) / s if forward else x * s + c).alias(f))
    return joined.select(*keep, *out)


def apply_scaler(df: DataFrame, params: DataFrame, features: Sequence[str], by: Sequence[str],
                 passthrough: Sequence[str] | None = None) -> DataFrame:
    """(x - center) / scale for each feature; other columns pass through and come first.

    Values are not clipped; a null or NaN value, or a missing parameter, gives null.
    """
    return _transform(df, params, features, by, passthrough, True)


def invert_scaler(df: DataFrame, params: DataFrame, features: Sequence[str], by: Sequence[str],
                  passthrough: Sequence[str] | None = None) -> DataFrame:
    """x * scale + center: undoes ``apply_scaler`` with the same parameters; each value stays on its row."""
    return _transform(df, params, features, by, passthrough, False)
