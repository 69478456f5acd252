"""Model evaluation jobs on scored grade 4 and grade 6 test rows.

Every job works on all cohorts (organisation, prediction year, moment) at
once. Evaluation rows are the distinct test rows with a 0/1 label and a
probability; the sweep jobs read them once and reduce them to a small score
histogram per cohort before any per-cohort work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.functions import band, classify, nan_to_null, safe_percent
from cohortlens.operators import metrics as M
from cohortlens.operators import zones as Z
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import load

COHORT = S.COHORT


def grade4_evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.evaluation_rows(load(spark, root, "pupils_g4"), S.LABEL, S.PROBABILITY)


def _eval_frame(rows: DataFrame) -> DataFrame:
    return rows.select(*COHORT, nan_to_null(S.LABEL).alias("label"),
                       nan_to_null(S.PROBABILITY).alias("probability"))


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts per cohort at a threshold, flagged invalid when one class only."""
    rows = _eval_frame(grade4_evaluation_rows(spark, root))
    return M.confusion(rows, "label", "probability", COHORT, threshold)


def binary_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """The nine classifier metrics per cohort."""
    return M.with_metrics(confusion_matrix(spark, root, threshold)).select(*COHORT, *M.METRICS)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Counts and metrics per cohort at the 51 grid thresholds, from one pass."""
    rows = _eval_frame(grade4_evaluation_rows(spark, root))
    return M.threshold_sweep(rows, "label", "probability", COHORT).select(
        *COHORT, "i", "threshold", "tn", "fp", "fn", "tp", *M.METRICS)


def target_bands(spark: SparkSession, root: str) -> DataFrame:
    """Which metrics sit inside the threshold chart's target bands."""
    return M.target_bands(threshold_sweep(spark, root)).select(
        *COHORT, "i", "ratio_ok", "fnr_ok", "predicted_rate_ok", "fpr_ok",
        "balanced_accuracy_ok", "mcc_ok")


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """One threshold per cohort: lowest weighted score, ties to the lower index."""
    return M.best_threshold(threshold_sweep(spark, root), COHORT)


def threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Weighted score, band flags and the best-threshold marker at every grid index."""
    sweep = threshold_sweep(spark, root)
    flagged = M.flag_best(sweep, COHORT)
    rate_ok = M.in_band("fnr", 0.05, 0.3) & M.in_band("predicted_rate", 0.05, 0.3) & M.in_band("fpr", 0.05, 0.3)
    quality_ok = M.in_band("balanced_accuracy", 0.7) & M.in_band("mcc", 0.3)
    return flagged.select(*COHORT, "i", "threshold", "weighted_score",
                          M.in_band("predicted_to_actual", 1.0, 1.5).alias("in_ratio_band"),
                          rate_ok.alias("in_rate_band"), quality_ok.alias("in_quality_band"),
                          "is_best")


def safe_percent_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Predicted failures as a percent of real failures, zero without real failures."""
    c = confusion_matrix(spark, root)
    actual = (F.col("tp") + F.col("fn")).alias("actual")
    predicted = (F.col("tp") + F.col("fp")).alias("predicted")
    return c.select(*COHORT, actual, predicted).withColumn(
        "percent", safe_percent("actual", "predicted"))


def model_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each cohort's model on the per-moment fnr and MCC limits."""
    m = M.with_metrics(confusion_matrix(spark, root), ["fnr", "mcc"])
    return M.quality_gate(m, S.FNR_LIMITS, S.MCC_LIMITS).select(
        *COHORT, "fnr", "mcc", "fnr_limit", "mcc_limit", "passed")


def fairness_report(spark: SparkSession, root: str) -> DataFrame:
    """Error rates per sensitive group with the fnr gap to the reference group."""
    rows = grade4_evaluation_rows(spark, root).select(
        *COHORT, nan_to_null(S.LABEL).alias("label"),
        nan_to_null(S.PROBABILITY).alias("probability"), *S.FAIRNESS_REFERENCE)
    return M.fairness(rows, "label", "probability", COHORT, S.FAIRNESS_REFERENCE).select(
        *COHORT, "attribute", "group_value", "n", "fnr", "predicted_rate", "fpr", "fnr_gap")


def average_precision_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Average precision and precision-recall area of the failure scores."""
    rows = _eval_frame(grade4_evaluation_rows(spark, root))
    return M.average_precision(rows, "label", "probability", COHORT)


def zone_recall_total(spark: SparkSession, root: str) -> DataFrame:
    """Recall over all zones per organisation, plus one grand total row."""
    rows = _eval_frame(grade4_evaluation_rows(spark, root))
    failed = F.col("label") == 1
    out = (rows.rollup("Organisme")
           .agg(F.count_if(failed).alias("actual"), F.count_if(failed & (F.col("probability") > 0.5)).alias("predicted"),
                F.grouping_id("Organisme").alias("_gid")))
    return out.select("Organisme", (F.col("_gid") == 1).alias("is_total"), "actual", "predicted",
                      safe_percent("actual", "predicted").alias("percent"))


def classify_at_threshold(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """0/1 prediction of every scored row with a strict comparison."""
    df = load(spark, root, "pupils_g4").where(F.col(S.DATASET_KIND).isNotNull())
    return df.select("Fiche", *COHORT, nan_to_null(S.PROBABILITY).alias("probability"),
                     classify(S.PROBABILITY, threshold).alias("predicted"))


def band_marks(spark: SparkSession, root: str) -> DataFrame:
    """Band of the grade 3 writing mark: right-closed bands, lowest edge included."""
    df = load(spark, root, "pupils_g4")
    mark = nan_to_null("ResultatFinal3eEcrire")
    return df.select("Fiche", mark.alias("mark"), band(mark).alias("band"))


def mark_for_moment(spark: SparkSession, root: str) -> DataFrame:
    """The writing mark of each cohort's moment, for both grades."""
    parts = []
    for table, subject, marks in (("pupils_g4", S.GRADE4, S.GRADE4_MOMENT_MARKS),
                                  ("pupils_g6", S.GRADE6, S.GRADE6_MOMENT_MARKS)):
        df = load(spark, root, table).select("Fiche", *COHORT, *marks.values()).withColumn(
            "sujet", F.lit(subject))
        parts.append(Z.mark_for_moment(df, marks, ["sujet", *COHORT]).select(
            "sujet", *COHORT, "Fiche", "mark_column", "mark"))
    return parts[0].unionByName(parts[1])


def assign_risk_zones(spark: SparkSession, root: str, fill_nulls: bool = True) -> DataFrame:
    """Risk zone of every grade 4 row from its moment's writing mark."""
    df = load(spark, root, "pupils_g4").select(
        "Fiche", *COHORT, S.LABEL, *S.GRADE4_MOMENT_MARKS.values())
    z = Z.assign_zones(df, S.GRADE4_MOMENT_MARKS, COHORT, S.LABEL, fill_nulls)
    return z.select("Fiche", *COHORT, nan_to_null(S.LABEL).alias("label"), "mark", "zone", "zone_order")


def risk_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How each cohort's test pupils spread over the zones and the pass zone."""
    rows = load(spark, root, "pupils_g4").dropDuplicates().where(F.col(S.DATASET_KIND) == S.KIND_TEST)
    rows = rows.select(*COHORT, S.LABEL, *S.GRADE4_MOMENT_MARKS.values())
    z = Z.assign_zones(rows, S.GRADE4_MOMENT_MARKS, COHORT, S.LABEL, True,
                       cohorts=_mark_source(spark, root, "pupils_g4", S.GRADE4_MOMENT_MARKS))
    names = [*Z.ZONES, Z.PASS]
    wide = z.groupBy(*COHORT).agg(
        *[F.count_if(F.col("zone") == n).alias(f"_n{i}") for i, n in enumerate(names)],
        F.count_if(F.col("zone").isNotNull()).alias("_zoned"))
    items = F.array(*[F.struct(F.lit(n).alias("zone"), F.col(f"_n{i}").alias("n"))
                      for i, n in enumerate(names)])
    return (wide.select(*COHORT, "_zoned", F.inline(items))
            .select(*COHORT, "zone", "n", F.try_divide(F.col("n").cast("double"), F.col("_zoned")).alias("share")))


def silent_failures_list(spark: SparkSession, root: str) -> DataFrame:
    """Failing pupils that the model (probability <= 0.5) or the marks (zone 3) miss."""
    rows = grade4_evaluation_rows(spark, root).where(nan_to_null(S.LABEL) == 1)
    rows = rows.select("Fiche", *COHORT, "Ecole", S.LABEL, S.PROBABILITY, *S.GRADE4_MOMENT_MARKS.values())
    z = Z.assign_zones(rows, S.GRADE4_MOMENT_MARKS, COHORT, S.LABEL, False,
                       cohorts=_mark_source(spark, root, "pupils_g4", S.GRADE4_MOMENT_MARKS))
    out = z.select("Fiche", *COHORT, "Ecole", "mark", nan_to_null(S.PROBABILITY).alias("probability"),
                   (nan_to_null(S.PROBABILITY) <= 0.5).alias("missed_by_model"),
                   F.coalesce(F.col("zone") == "zone_3", F.lit(False)).alias("missed_by_marks"))
    return out.where(F.col("missed_by_model") | F.col("missed_by_marks"))


def _mark_source(spark: SparkSession, root: str, table: str, marks: dict[str, str]) -> DataFrame:
    """All rows of a pupil table, for judging which mark columns a cohort has."""
    return load(spark, root, table).select(*COHORT, *marks.values())


def _zoned_eval_rows(rows: DataFrame, marks: dict[str, str], cohorts: DataFrame) -> DataFrame:
    rows = rows.select(*COHORT, S.LABEL, S.PROBABILITY, *marks.values())
    z = Z.assign_zones(rows, marks, COHORT, S.LABEL, False, cohorts=cohorts)
    return z.select(*COHORT, nan_to_null(S.LABEL).alias("label"),
                    nan_to_null(S.PROBABILITY).alias("probability"), "mark", "zone")


def zone_recall_report(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Real failures caught per mark zone per cohort, with a total row.

    Returns the report and the cohorts rejected because a row has a null mark
    in the moment's column; a rejected cohort has no report rows.
    """
    z = _zoned_eval_rows(grade4_evaluation_rows(spark, root), S.GRADE4_MOMENT_MARKS,
                         _mark_source(spark, root, "pupils_g4", S.GRADE4_MOMENT_MARKS))
    z = z.withColumn("predicted", classify("probability", 0.5))
    nulls = F.count_if(F.col("mark").isNull()).alias("n_null_marks")
    report = Z.zone_recall(z, COHORT, "label", "predicted", extra=[nulls])
    rejected = report.where(F.col("n_null_marks") > 0).select(*COHORT, "n_null_marks").distinct()
    report = report.where(F.col("n_null_marks") == 0)
    return report.select(*COHORT, "zone", "actual", "predicted", "percent"), rejected


def zone_recall_report_rows(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """The report; the rejected cohorts are stored as Parquet in ``rejected_path``, by default a new folder
    ``zone_recall_rejected-...`` of the shared folder."""
    report, rejected = zone_recall_report(spark, root)
    rejected.write.parquet(rejected_path or new_run_dir(spark, "zone_recall_rejected"))
    return report


def evaluate_cohorts(rows: DataFrame, marks: dict[str, str], cohorts: DataFrame) -> DataFrame:
    """Best threshold per cohort with its counts, fnr, MCC and recall by zone.

    One histogram of (cohort, zone, score bucket, label) holds everything. Each
    cohort's histogram (at most 4 x 52 entries) is gathered into one row, and
    the sweep, the best index, the counts there and the zone recall are all
    computed on that row, so the pupil rows are read and shuffled once.
    """
    z = _zoned_eval_rows(rows, marks, cohorts)
    hist = M.score_histogram(z, "label", "probability", COHORT, ["zone"])
    per = hist.groupBy(*COHORT).agg(
        F.collect_list(F.struct("zone", "bucket", "pos", "neg")).alias("_h"),
        F.sum("pos").cast("double").alias("_P"), F.sum("neg").cast("double").alias("_N"))

    def total(field: str, keep) -> Column:
        return F.aggregate(F.filter("_h", keep), F.lit(0).cast("long"), lambda acc, x: acc + x[field])

    def score(i: Column) -> Column:
        tp = total("pos", lambda x: x["bucket"] > i).cast("double")
        fp = total("neg", lambda x: x["bucket"] > i).cast("double")
        fnr = F.when(F.col("_P") > 0, (F.col("_P") - tp) / F.col("_P"))
        rate = (tp + fp) / (F.col("_P") + F.col("_N"))
        return F.struct((F.lit(9.0) * fnr * fnr + rate * rate).alias("ws"), i.alias("i"))

    scores = F.transform(F.sequence(F.lit(0), F.lit(M.GRID_SIZE - 1)), score)
    per = per.withColumn("_best", F.array_min(F.filter(scores, lambda x: x["ws"].isNotNull())))
    b = F.col("_best.i")
    tp = total("pos", lambda x: x["bucket"] > b)
    fp = total("neg", lambda x: x["bucket"] > b)
    counts = per.select(
        *COHORT, "_h", b.alias("best_index"),
        F.when(b.isNotNull(), F.col("_N").cast("long") - fp).alias("tn"),
        F.when(b.isNotNull(), fp).alias("fp"),
        F.when(b.isNotNull(), F.col("_P").cast("long") - tp).alias("fn"),
        F.when(b.isNotNull(), tp).alias("tp"))
    def in_zone(zn: str, caught: bool):
        if caught:
            return lambda x: (x["zone"] == zn) & (x["bucket"] > F.col("best_index"))
        return lambda x: x["zone"] == zn

    recall = {}
    for k, zn in enumerate(Z.ZONES):
        actual = total("pos", in_zone(zn, False))
        caught = F.coalesce(total("pos", in_zone(zn, True)), F.lit(0).cast("long"))
        recall[f"recall_zone_{k + 1}"] = safe_percent(actual, caught)
    m = M.metric_columns()
    return counts.select(
        *COHORT, "best_index",
        (F.col("best_index").cast("double") * F.lit(M.GRID_STEP)).alias("threshold"),
        "tn", "fp", "fn", "tp", m["fnr"].alias("fnr"), m["mcc"].alias("mcc"),
        *[v.alias(k) for k, v in recall.items()])


def evaluate_cohort_model(spark: SparkSession, root: str) -> DataFrame:
    """Grade 4: best threshold per cohort, its metrics and recall by mark zone."""
    return evaluate_cohorts(grade4_evaluation_rows(spark, root), S.GRADE4_MOMENT_MARKS,
                            _mark_source(spark, root, "pupils_g4", S.GRADE4_MOMENT_MARKS))


def evaluate_grade6_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Grade 6: the same evaluation with the grade 6 writing marks."""
    rows = M.evaluation_rows(load(spark, root, "pupils_g6"), S.LABEL, S.PROBABILITY)
    return evaluate_cohorts(rows, S.GRADE6_MOMENT_MARKS,
                            _mark_source(spark, root, "pupils_g6", S.GRADE6_MOMENT_MARKS))
