"""Risk zones from the writing mark of the prediction moment, and recall by zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import band, nan_to_null, safe_percent, value_missing
from cohortlens.functions.columns import DEFAULT_EDGES
from cohortlens.operators.joins import null_safe_join

ZONES = ["zone_1", "zone_2", "zone_3"]
PASS = "pass"


def mark_for_moment(df: DataFrame, moment_marks: dict[str, str],
                    by: Sequence[str], moment: str = "Precision",
                    cohorts: DataFrame | None = None) -> DataFrame:
    """Adds ``mark_column`` and ``mark``: the writing mark of each group's moment.

    A mark column counts as absent for a group when it is null or NaN on all
    the group's rows; the choice then falls back to the column of an earlier
    moment (2 to 1 to 0). It is a per-group choice, not a per-row coalesce.
    The presence flags come from one small aggregate joined back on ``by``;
    ``cohorts``, when given, holds the full rows of the groups (``df`` may be
    a subset of them) and the presence is judged on it.
    """
    if moment not in by:
        raise ValueError("the moment column must be one of the grouping columns")
    moments = sorted(moment_marks)
    flags = (df if cohorts is None else cohorts).groupBy(*by).agg(*[
        F.max((~value_missing(moment_marks[m])).cast("int")).alias(f"_has_{m}") for m in moments])
    choice: Column | None = None
    for k, m in enumerate(moments):
        pick: Column = F.lit(moment_marks[moments[0]])
        for j in range(1, k + 1):
            pick = F.when(F.col(f"_has_{moments[j]}") == 1,
                          F.lit(moment_marks[moments[j]])).otherwise(pick)
        choice = (F.when(F.col(moment) == m, pick) if choice is None
                  else choice.when(F.col(moment) == m, pick))
    flags = flags.select(*by, choice.alias("mark_column"))
    out = null_safe_join(df, flags, by, "left")
    value: Column | None = None
    for m in moments:
        c = moment_marks[m]
        value = (F.when(F.col("mark_column") == c, nan_to_null(c)) if value is None
                 else value.when(F.col("mark_column") == c, nan_to_null(c)))
    return out.withColumn("mark", value)


def zone_of(mark: str | Column, label: str | Column, fill_nulls: bool = True,
            edges: Sequence[float] = DEFAULT_EDGES, labels: Sequence[str] = ZONES,
            pass_label: str = PASS) -> tuple[Column, Column]:
    """Zone name and order of a pupil: the mark's band, pass where the label is 0.

    With ``fill_nulls`` a row without a band (null, or outside the edges) is put
    in the first zone. "Pass" is applied last and only where the label equals
    0; a null label keeps its band zone.
    """
    b = band(mark, edges)
    if fill_nulls:
        b = F.coalesce(b, F.lit(1))
    lab = F.col(label) if isinstance(label, str) else label
    is_pass = F.coalesce(nan_to_null(lab) == 0, F.lit(False))
    name: Column = F.lit(None).cast("string")
    for k in range(len(labels), 0, -1):
        name = F.when(b == k, F.lit(labels[k - 1])).otherwise(name)
    zone = F.when(is_pass, F.lit(pass_label)).otherwise(name)
    order = F.when(is_pass, F.lit(len(labels) + 1)).otherwise(b).cast("int")
    return zone, order


def assign_zones(df: DataFrame, moment_marks: dict[str, str], by: Sequence[str],
                 label: str, fill_nulls: bool = True, moment: str = "Precision",
                 cohorts: DataFrame | None = None) -> DataFrame:
    """Adds mark_column, mark, zone and zone_order to every row."""
    marked = mark_for_moment(df, moment_marks, by, moment, cohorts)
    zone, order = zone_of("mark", label, fill_nulls)
    return marked.withColumn("zone", zone).withColumn("zone_order", order)


def zone_recall(zoned: DataFrame, by: Sequence[str], label: str, predicted: str,
                zones: Sequence[str] = ZONES, pass_label: str = PASS,
                total: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """Real failures, those predicted and the percent, per group and zone.

    Every zone of the list appears for every group, the pass zone with zeros
    (a passing pupil is never a real failure); ``total`` adds a row over all
    real failures of the group, zoned or not. One aggregate with conditional
    sums; the zone rows are produced from its columns, not by a join.
    ``extra`` aggregates are computed in the same pass and kept as columns.
    """
    is_fail = F.coalesce(nan_to_null(label) == 1, F.lit(False))
    hit = is_fail & (F.col(predicted) == 1)
    aggs = []
    for i, z in enumerate(zones):
        aggs += [F.count_if(is_fail & (F.col("zone") == z)).alias(f"_a{i}"),
                 F.count_if(hit & (F.col("zone") == z)).alias(f"_p{i}")]
    aggs += [F.count_if(is_fail).alias("_at"), F.count_if(hit).alias("_pt"), *extra]
    wide = zoned.groupBy(*by).agg(*aggs)
    kept = [c for c in wide.columns if not c.startswith("_")]
    items = [F.struct(F.lit(z).alias("zone"), F.col(f"_a{i}").alias("actual"),
                      F.col(f"_p{i}").alias("predicted")) for i, z in enumerate(zones)]
    items.append(F.struct(F.lit(pass_label).alias("zone"), F.lit(0).cast("long").alias("actual"),
                          F.lit(0).cast("long").alias("predicted")))
    if total:
        items.append(F.struct(F.lit("total").alias("zone"), F.col("_at").alias("actual"),
                              F.col("_pt").alias("predicted")))
    return (wide.select(*kept, F.inline(F.array(*items)))
            .withColumn("percent", safe_percent("actual", "predicted")))
