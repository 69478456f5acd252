"""Exact quantiles of groups of any size, by repeated range counts.

Each round splits the range that still holds a wanted value at approximate
percentiles and counts the values between them, so it leaves about a hundredth
of the values. A task holds the splitters and counts of a group, and in the end at
most ``keep`` values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import nan_to_null
from cohortlens.operators.joins import null_safe_join
from cohortlens.session import cut_lineage

SPLITTERS = [k / 100 for k in range(101)]


def exact_quantiles(df: DataFrame, features: Sequence[str], by: Sequence[str], quantiles: Sequence[float], keep: int = 10_000) -> DataFrame:
    """One row per group and feature: ``feature``, ``n_values`` and the ``quantiles`` (0 to 1), interpolated linearly.

    Null and NaN are skipped; a feature without values has null quantiles. The
    result equals Spark's ``percentile``, which keeps every distinct value of a group in one task.
    """
    key = [*by, "_feature"]
    items = F.array(*[F.struct(F.lit(f).alias("_feature"), nan_to_null(F.col(f).cast("double")).alias("_x")) for f in features])
    values = df.select(*by, F.inline(items))
    sizes = cut_lineage(values.groupBy(*key).agg(F.count("_x").alias("n_values")))
    places = F.array(*[F.lit(float(q)) * (F.col("n_values") - 1) for q in quantiles])
    ranks = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(F.floor(p), F.ceil(p)))))
    # values up to and including ``_below`` many are out of the range (_low, _high); a found value ends the search
    wanted = cut_lineage(sizes.where("n_values > 0").select(
        *key, F.explode(ranks).alias("_rank"), F.lit(None).cast("double").alias("_low"), F.lit(None).cast("double").alias("_high"),
        F.lit(0).cast("long").alias("_below"), F.col("n_values").alias("_left"), F.lit(None).cast("double").alias("_found")))
    target = [*key, "_rank"]

    def in_range(open_: DataFrame) -> DataFrame:
        rows = null_safe_join(values.where(F.col("_x").isNotNull()), open_, key)
        return rows.where((F.col("_low").isNull() | (F.col("_x") > F.col("_low"))) & (F.col("_high").isNull() | (F.col("_x") < F.col("_high"))))

    while not (large := wanted.where(F.col("_found").isNull() & (F.col("_left") > keep))).isEmpty():
        cuts = in_range(large).groupBy(*target).agg(F.array_distinct(F.percentile_approx("_x", SPLITTERS, 10_000)).alias("_cuts"))
        large = cut_lineage(null_safe_join(large, cuts, target))
        # an even bucket 2k holds the values equal to cut k, the odd one after it those up to the next cut
        at_most = F.size(F.filter("_cuts", lambda c: c <= F.col("_x")))
        bucket = at_most * 2 - F.coalesce((F.get("_cuts", at_most - 1) == F.col("_x")).cast("int"), F.lit(0)) - 1
        counts = in_range(large).groupBy(*target, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
        counts = counts.groupBy(*target).agg(F.array_sort(F.collect_list(F.struct("_bucket", "_n"))).alias("_counts"))
        start = F.struct(F.col("_below").alias("below"), F.lit(None).cast("int").alias("bucket"), F.lit(0).cast("long").alias("n"))
        hit = F.aggregate("_counts", start, lambda a, c: F.when(a["bucket"].isNotNull(), a).when(
            F.col("_rank") < a["below"] + c["_n"], F.struct(a["below"].alias("below"), c["_bucket"].alias("bucket"), c["_n"].alias("n"))).otherwise(
            F.struct((a["below"] + c["_n"]).alias("below"), F.lit(None).cast("int").alias("bucket"), F.lit(0).cast("long").alias("n"))))
        searched = null_safe_join(large, counts, target).withColumn("_hit", hit)
        cut = F.floor((F.col("_hit.bucket") + 1) / 2).cast("int")  # cuts up to the bucket's values
        equal = F.col("_hit.bucket") % 2 == 0
        searched = searched.select(
            *target, F.coalesce(F.when(cut > 0, F.get("_cuts", cut - 1)), "_low").alias("_low"), F.coalesce(F.get("_cuts", cut), "_high").alias("_high"),
            F.col("_hit.below").alias("_below"), F.col("_hit.n").alias("_left"), F.when(equal, F.get("_cuts", F.floor(F.col("_hit.bucket") / 2).cast("int"))).alias("_found"))
        wanted = cut_lineage(wanted.where(F.col("_found").isNotNull() | (F.col("_left") <= keep)).unionByName(searched))

    rest = in_range(wanted.where(F.col("_found").isNull())).groupBy(*target, "_below").agg(F.array_sort(F.collect_list("_x")).alias("_values"))
    found = wanted.where(F.col("_found").isNotNull()).select(*target, F.col("_found").alias("_value")).unionByName(
        rest.select(*target, F.get("_values", (F.col("_rank") - F.col("_below")).cast("int")).alias("_value")))
    by_rank = found.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at"))

    def value(place):
        low, high = F.floor(place), F.ceil(place)
        return F.when(low == high, F.col("_at")[low]).otherwise((high - place) * F.col("_at")[low] + (place - low) * F.col("_at")[high])

    return null_safe_join(sizes, by_rank, key, "left").select(
        *by, F.col("_feature").alias("feature"), "n_values", F.when(F.col("n_values") > 0, F.transform(places, value)).alias("quantiles"))
