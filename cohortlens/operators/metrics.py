"""Binary-classifier evaluation per group: confusion counts, the nine metrics,
the single-pass threshold sweep, target bands, the best threshold, the quality
gate, fairness breakdowns and precision-recall summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import grid_thresholds, nan_to_null
from cohortlens.functions.columns import GRID_SIZE, GRID_STEP
from cohortlens.operators.joins import null_safe_join
from cohortlens.session import cut_lineage

METRICS = ["fnr", "predicted_rate", "fpr", "weighted_score", "f1_weighted", "mcc",
           "accuracy", "balanced_accuracy", "predicted_to_actual"]


def evaluation_rows(df: DataFrame, label: str, prob: str, kind_col: str = "TypeDataset",
                    kind: str | None = "Test", distinct: bool = True) -> DataFrame:
    """Rows fit for evaluation: the given row kind, label 0 or 1, a probability.

    With ``distinct``, rows identical in all columns count once (NaN equal to
    NaN). The filter only reads row values, so the optimizer runs it below
    the de-duplication, at the scan.
    """
    rows = df.dropDuplicates() if distinct else df
    cond = nan_to_null(label).isin(0.0, 1.0) & nan_to_null(prob).isNotNull()
    if kind is not None:
        cond = cond & (F.col(kind_col) == kind)
    return rows.where(cond)


def confusion(df: DataFrame, label: str, prob: str, by: Sequence[str],
              threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group (label 1 positive, failure iff prob > threshold) and
    ``valid``, true when labels and predictions together show both classes.
    Rows with a null label are left out of the counts."""
    y = nan_to_null(label)
    p = F.coalesce(nan_to_null(prob) > F.lit(float(threshold)), F.lit(False))
    out = df.groupBy(*by).agg(
        F.count_if((y == 0) & ~p).alias("tn"),
        F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"),
        F.count_if((y == 1) & p).alias("tp"),
    )
    return out.withColumn("valid", both_classes())


def both_classes() -> Column:
    has_pos = (F.col("tp") + F.col("fn") + F.col("fp")) > 0
    has_neg = (F.col("tn") + F.col("fp") + F.col("fn")) > 0
    return has_pos & has_neg


def metric_columns(tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp") -> dict[str, Column]:
    """The nine metrics from the four counts, as column expressions.

    Products are taken in doubles, so MCC cannot overflow. A zero denominator
    gives null, except for an F1 (0) and MCC (0 when its root is 0).
    """
    TN, FP, FN, TP = (F.col(c).cast("double") for c in (tn, fp, fn, tp))
    P, N = TP + FN, TN + FP
    n = P + N
    fnr = F.try_divide(FN, P)
    rate = F.try_divide(TP + FP, n)
    f1_pos = F.coalesce(F.try_divide(2 * TP, 2 * TP + FP + FN), F.lit(0.0))
    f1_neg = F.coalesce(F.try_divide(2 * TN, 2 * TN + FP + FN), F.lit(0.0))
    root = F.sqrt((TP + FP) * P * N * (TN + FN))
    recall_pos, recall_neg = F.try_divide(TP, P), F.try_divide(TN, N)
    return {
        "fnr": fnr,
        "predicted_rate": rate,
        "fpr": F.try_divide(FP, N),
        "weighted_score": F.lit(9.0) * fnr * fnr + rate * rate,
        "f1_weighted": F.try_divide(P * f1_pos + N * f1_neg, n),
        "mcc": F.when(n > 0, F.when(root == 0, F.lit(0.0))
                      .otherwise((TP * TN - FP * FN) / root)),
        "accuracy": F.try_divide(TP + TN, n),
        "balanced_accuracy": F.when((P > 0) & (N > 0), (recall_pos + recall_neg) / 2)
                              .when(P > 0, recall_pos).when(N > 0, recall_neg),
        "predicted_to_actual": F.try_divide(TP + FP, P),
    }


def with_metrics(counts: DataFrame, names: Sequence[str] = METRICS) -> DataFrame:
    cols = metric_columns()
    return counts.withColumns({k: cols[k] for k in names})


def binary_metrics(df: DataFrame, label: str, prob: str, by: Sequence[str],
                   threshold: float = 0.5) -> DataFrame:
    return with_metrics(confusion(df, label, prob, by, threshold))


def score_bucket(prob: str | Column, size: int = GRID_SIZE) -> Column:
    """Number of grid thresholds strictly below the probability (0..size).

    At grid index i a row is predicted positive exactly when its bucket is
    above i. The comparisons use the grid's own doubles, so ties with grid
    values such as 0.14 or 0.56 fall as a direct comparison would.
    """
    p = nan_to_null(prob)
    total: Column = F.lit(0)
    for t in grid_thresholds(size):
        total = total + (p > F.lit(t)).cast("int")
    return total


def score_histogram(df: DataFrame, label: str, prob: str, by: Sequence[str],
                    extra: Sequence[str] = (), size: int = GRID_SIZE) -> DataFrame:
    """Positive and negative counts per group, extra keys and score bucket.

    This is the only pass over the rows that a sweep needs: at most
    2 * (size + 1) counts per group and extra key, combined map-side.
    """
    y = nan_to_null(label)
    return (df.withColumn("bucket", score_bucket(prob, size))
              .groupBy(*by, *extra, "bucket")
              .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def sweep_from_histogram(hist: DataFrame, by: Sequence[str], size: int = GRID_SIZE) -> DataFrame:
    """tn, fp, fn, tp at every grid index from a score histogram.

    Each group's histogram (at most size + 1 buckets) is gathered into one
    array and the counts above each index are summed with higher-order
    functions, so every group yields all ``size`` indexes without a join.
    """
    per_bucket = hist.groupBy(*by, "bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    grouped = per_bucket.groupBy(*by).agg(
        F.collect_list(F.struct("bucket", "pos", "neg")).alias("_h"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))

    def above(i: Column, field: str) -> Column:
        return F.aggregate(F.filter("_h", lambda x: x["bucket"] > i), F.lit(0).cast("long"),
                           lambda acc, x: acc + x[field])

    points = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                         lambda i: F.struct(i.alias("i"), above(i, "pos").alias("tp"),
                                            above(i, "neg").alias("fp")))
    grid = F.array(*[F.lit(t) for t in grid_thresholds(size)])
    return (grouped.select(*by, "_P", "_N", F.inline(points))
            .select(*by, F.col("i").cast("int").alias("i"),
                    F.element_at(grid, F.col("i") + 1).alias("threshold"),
                    (F.col("_N") - F.col("fp")).alias("tn"), "fp",
                    (F.col("_P") - F.col("tp")).alias("fn"), "tp"))


def threshold_sweep(df: DataFrame, label: str, prob: str, by: Sequence[str],
                    size: int = GRID_SIZE) -> DataFrame:
    """Counts and the nine metrics at every grid threshold, in one pass over ``df``."""
    return with_metrics(sweep_from_histogram(score_histogram(df, label, prob, by, (), size), by, size))


def best_index_column() -> Column:
    """Ordering that picks the lowest weighted score, ties to the lower index."""
    return F.when(F.col("weighted_score").isNotNull(), F.struct("weighted_score", "i"))


def best_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: the index with the lowest non-null weighted score (ties to the
    lowest index), its threshold and score; nulls when all scores are null."""
    best = sweep.groupBy(*by).agg(F.min(best_index_column()).alias("_b"))
    return best.select(*by, F.col("_b.i").alias("best_index"),
                       (F.col("_b.i").cast("double") * F.lit(0.02)).alias("threshold"),
                       F.col("_b.weighted_score").alias("weighted_score"))


def flag_best(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``is_best``: true on the one best index per group, if any.

    The window holds one group's grid points only, a fixed-size frame.
    """
    w = Window.partitionBy(*by)
    best = F.min(best_index_column()).over(w)
    return sweep.withColumn("is_best", F.coalesce(F.col("i") == best["i"], F.lit(False)))


def in_band(c: str, low: float | None = None, high: float | None = None) -> Column:
    x = F.col(c)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (x >= low)
    if high is not None:
        cond = cond & (x <= high)
    return F.coalesce(cond, F.lit(False))


def target_bands(sweep: DataFrame) -> DataFrame:
    """Adds one flag per metric that has a target band on the threshold chart.

    Bands are inclusive; a null metric is outside. ``f1_weighted`` has none.
    """
    return sweep.withColumns({
        "ratio_ok": in_band("predicted_to_actual", 1.0, 1.5),
        "fnr_ok": in_band("fnr", 0.05, 0.3),
        "predicted_rate_ok": in_band("predicted_rate", 0.05, 0.3),
        "fpr_ok": in_band("fpr", 0.05, 0.3),
        "balanced_accuracy_ok": in_band("balanced_accuracy", 0.7),
        "mcc_ok": in_band("mcc", 0.3),
    })


def quality_gate(metrics: DataFrame, fnr_limits: dict[str, float], mcc_limits: dict[str, float],
                 moment: str = "Precision") -> DataFrame:
    """Adds the limits of each row's moment and ``passed``: fnr at most its limit
    and mcc at least its limit (equality passes); a null metric fails."""
    def lookup(limits: dict[str, float]) -> Column:
        pairs = [x for k, v in sorted(limits.items()) for x in (F.lit(k), F.lit(float(v)))]
        return F.element_at(F.create_map(*pairs), F.col(moment))

    out = metrics.withColumns({"fnr_limit": lookup(fnr_limits), "mcc_limit": lookup(mcc_limits)})
    ok = (F.col("fnr") <= F.col("fnr_limit")) & (F.col("mcc") >= F.col("mcc_limit"))
    return out.withColumn("passed", F.coalesce(ok, F.lit(False)))


def fairness(df: DataFrame, label: str, prob: str, by: Sequence[str],
             reference: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """Counts and rates per group, sensitive attribute and attribute value, with the
    gap in fnr to the attribute's reference value.

    Values are compared as stored text; null is a group of its own. Each row is
    expanded once per attribute before one aggregate, so the table is read once.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"),
                               F.col(a).cast("string").alias("group_value")) for a in reference])
    counts = confusion(df.select(*by, label, prob, F.explode(pairs).alias("_g"))
                       .select(*by, label, prob, "_g.attribute", "_g.group_value"),
                       label, prob, [*by, "attribute", "group_value"], threshold)
    m = metric_columns()
    counts = counts.withColumns({
        "n": F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"),
        "fnr": m["fnr"], "predicted_rate": m["predicted_rate"], "fpr": m["fpr"]})
    ref_pairs = [x for k, v in reference.items() for x in (F.lit(k), F.lit(v))]
    is_ref = F.col("group_value").eqNullSafe(F.element_at(F.create_map(*ref_pairs), F.col("attribute")))
    w = Window.partitionBy(*by, "attribute")
    ref_fnr = F.max(F.when(is_ref, F.col("fnr"))).over(w)
    return counts.withColumn("fnr_gap", F.col("fnr") - ref_fnr)


def descending_running_sums(df: DataFrame, by: Sequence[str], order: str,
                            values: Sequence[str], slices: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` in descending ``order`` within each group.

    A group may hold a large share of all rows, and most of them may lie close
    together, so no window spans a whole group: the rows are cut into ranges
    of about equal row counts (``slices``, by default as many as a shuffle
    has partitions), each slice gets the totals of all higher slices of its
    group from a small aggregate, and a window runs only within a slice. The
    cut rows are checkpointed, which keeps the slices the same for both reads.
    """
    ranges = [*by, F.col(order).desc()]
    ranged = df.repartitionByRange(slices, *ranges) if slices else df.repartitionByRange(*ranges)
    sliced = cut_lineage(ranged.withColumn("_slice", F.spark_partition_id()))
    totals = sliced.groupBy(*by, "_slice").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    higher = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_slice", *[
        F.coalesce(F.sum(f"_t_{v}").over(higher), F.lit(0)).alias(f"_o_{v}") for v in values])
    joined = null_safe_join(sliced, offsets, [*by, "_slice"], "inner")
    within = Window.partitionBy(*by, "_slice").orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return joined.select(*df.columns, *[
        (F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in values])


def average_precision(df: DataFrame, label: str, prob: str, by: Sequence[str]) -> DataFrame:
    """Average precision and trapezoid precision-recall area per group.

    Points are the distinct probability values in descending order, each with
    the precision and recall of 'probability >= v'; the area starts at
    (recall 0, precision 1). Both are null for a group with no real failure.
    """
    y = nan_to_null(label)
    p = nan_to_null(prob)
    points = (df.groupBy(*by, p.alias("_v"))
                .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    cum = descending_running_sums(points, by, "_v", ["pos", "neg"])
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    prec = tp / (tp + fp)
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    prev_prec = F.when((prev_tp + prev_fp) == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    summed = cum.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"),
        F.sum(F.col("pos") * prec).alias("_ap"),
        F.sum(F.col("pos") * (prec + prev_prec) / 2).alias("_auc"))
    return summed.select(*by, "n_pos",
                         F.try_divide(F.col("_ap"), F.col("n_pos").cast("double")).alias("average_precision"),
                         F.try_divide(F.col("_auc"), F.col("n_pos").cast("double")).alias("pr_auc"))
