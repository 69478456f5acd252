"""Client configuration: defaults, attachment to cohorts and coverage."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.functions import prediction_dates


def with_default_dates(config: DataFrame, year: str = "Annee") -> DataFrame:
    """date_1..date_3 from the stored planned dates, or the year's defaults where
    missing; ``n_defaulted`` counts the defaults taken."""
    defaults = prediction_dates(year)
    stored = ["DatePrevu1erePrediction", "DatePrevu2ePrediction", "DatePrevu3ePrediction"]
    out = config.withColumns({f"date_{k + 1}": F.coalesce(F.col(s), d)
                              for k, (s, d) in enumerate(zip(stored, defaults))})
    n = sum((F.col(s).isNull().cast("int") for s in stored), F.lit(0))
    return out.withColumn("n_defaulted", n.cast("int"))


def attach_config(cohorts: DataFrame, config: DataFrame, client: str = "IdClient",
                  year: str = "AnneePrediction") -> DataFrame:
    """Each cohort's configuration for its client and year (exact text match), or
    the defaults flagged ``is_default``; several matching rows give several rows."""
    cfg = config.select(
        F.col("IdClient").alias("_cfg_client"), F.col("Annee").alias("_cfg_year"),
        F.col("CutOffPrediction").alias("_cut"), F.col("ScoreFNR").alias("_fnr"),
        F.col("ScoreTPE").alias("_tpe"), F.col("DatePrevu1erePrediction").alias("_d1"),
        F.col("DatePrevu2ePrediction").alias("_d2"), F.col("DatePrevu3ePrediction").alias("_d3"),
        F.lit(True).alias("_matched"))
    joined = cohorts.join(cfg, (F.col(client) == F.col("_cfg_client")) & (F.col(year) == F.col("_cfg_year")), "left")
    is_default = F.col("_matched").isNull()
    d1, d2, d3 = prediction_dates(year)

    def pick(stored: str, default) -> F.Column:
        return F.when(is_default, default).otherwise(F.col(stored))

    keep = [c for c in cohorts.columns]
    return joined.select(
        *keep,
        pick("_cut", F.lit(S.DEFAULT_CUT_OFF).cast("long")).alias("cut_off"),
        pick("_fnr", F.lit(S.DEFAULT_SCORE_FNR).cast("long")).alias("score_fnr"),
        pick("_tpe", F.lit(S.DEFAULT_SCORE_TPE).cast("long")).alias("score_tpe"),
        pick("_d1", d1).alias("date_1"), pick("_d2", d2).alias("date_2"), pick("_d3", d3).alias("date_3"),
        is_default.alias("is_default"))


def config_coverage(pairs: DataFrame, config: DataFrame, client: str = "IdClient",
                    year: str = "AnneePrediction") -> DataFrame:
    """Per (client, year) pair: configuration rows matching it and whether they are
    absent ('default'), all identical ('single') or different ('conflict')."""
    per_row = config.groupBy(*config.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(F.col("IdClient").alias("_cfg_client"), F.col("Annee").alias("_cfg_year")).agg(
        F.sum("_n").alias("n_config_rows"), F.count(F.lit(1)).alias("_versions"))
    joined = pairs.join(per_key, (F.col(client) == F.col("_cfg_client")) & (F.col(year) == F.col("_cfg_year")), "left")
    n = F.coalesce(F.col("n_config_rows"), F.lit(0)).cast("long")
    status = F.when(n == 0, F.lit("default")).when(F.col("_versions") == 1, F.lit("single")).otherwise(F.lit("conflict"))
    return joined.select(*pairs.columns, n.alias("n_config_rows"), status.alias("status"))
