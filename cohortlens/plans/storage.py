"""Storage jobs: cohort files in, versioned datasets, parameters and results tables out.

Paths of files, stores and tables are arguments; the jobs that only take a
data folder keep what they write in a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.operators import cleaning, scaling
from cohortlens.operators.joins import null_safe_join
from cohortlens.plans.scaling import training_rows
from cohortlens.session import cut_lineage, new_run_dir
from cohortlens.sources import csv as C
from cohortlens.sources import datasets, params, results
from cohortlens.sources.cohort_files import store_files
from cohortlens.sources.tables import load

COHORT = S.COHORT
SCORE_KEY = ["sujet", *COHORT, "Fiche", "methode"]


def read_cohort_file(spark: SparkSession, path: str, schema: T.StructType = S.GRADE4_SCHEMA) -> DataFrame:
    """One delimited cohort file typed by header name, NaN as null, in declared column order."""
    typed = C.read_typed_csv(spark, path, schema)
    return cleaning.nan_to_null(typed.select(*schema.fieldNames()))


def find_cohort_files(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort file under ``root`` keyed by the subject, organisation, year,
    moment and kind of its name, with its number of data records."""
    files = C.count_data_records(spark, root)
    keys = C.file_keys(F.col("file_name"))
    return files.select(keys["sujet"].alias("sujet"), keys["Organisme"].alias("Organisme"),
                        keys["AnneePrediction"].alias("AnneePrediction"),
                        keys["Precision"].alias("Precision"), keys["kind"].alias("kind"),
                        "file_name", "n_rows")


def ingest_cohort_files(spark: SparkSession, files_root: str, store_root: str,
                        schema: T.StructType = S.GRADE4_SCHEMA, subject: str = S.GRADE4) -> DataFrame:
    """Reads every raw cohort file of ``subject`` with the declared schema and stores
    the accepted rows as a new raw version of each cohort.

    Returns one row per cohort that has a file, empty ones included: sujet,
    cohort keys, version, data records and rejected ones.
    """
    glob = f"{subject}_*_raw.csv"
    counts = store_files(C.read_lines(spark, files_root, recursive=True, glob=glob), store_root, schema)
    keys = C.file_keys(F.col("file_name"))
    listed = C.list_files(spark, files_root, glob).select(*[keys[k].alias(k) for k in COHORT]).distinct()
    out = null_safe_join(listed, counts, COHORT, "left")
    return out.select(F.lit(subject).alias("sujet"), *COHORT, *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("version", "n_rows", "n_rejected")])


def register_dataset_version(spark: SparkSession, root: str, stage: str = "raw",
                             split: str = "none", store_root: str | None = None) -> DataFrame:
    """Stores the grade 4 rows as a new version of each cohort for a stage and split."""
    store = store_root or new_run_dir(spark, "datasets")
    return datasets.write_version(load(spark, root, "pupils_g4"), store, stage, split, COHORT)


SCALER_PARAMS_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType(), True) for c in COHORT],
    T.StructField("feature", T.StringType(), True),
    T.StructField("center", T.DoubleType(), True),
    T.StructField("scale", T.DoubleType(), True),
])


def save_scaler_params(spark: SparkSession, root: str, params_root: str | None = None) -> DataFrame:
    """Fits the grade 3 mark scalers per cohort, stores them and reads them back."""
    fitted = scaling.fit_scaler(training_rows(spark, root), S.GRADE4_MARKS_3E, COHORT)
    target = params_root or new_run_dir(spark, "scaler_params")
    params.save_params(fitted.select(*SCALER_PARAMS_SCHEMA.fieldNames()), target, COHORT)
    return params.load_params(spark, target, SCALER_PARAMS_SCHEMA)


def grade6_prediction_rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "pupils_g6").where(
        F.col(S.DATASET_KIND).isin(S.KIND_PREDICTION, S.KIND_STAGING_PREDICTION))


def write_predictions_table(spark: SparkSession, root: str, table_root: str | None = None,
                            batch_id: str | None = None) -> DataFrame:
    """Appends the grade 6 scored rows to the results table (173 columns, NaN as null)."""
    target = table_root or new_run_dir(spark, "results_grade6")
    results.append_batch(grade6_prediction_rows(spark, root), target, batch_id, S.GRADE6_RESULT_SCHEMA)
    return results.read_results(spark, target, S.GRADE6_RESULT_SCHEMA)


GRADE4_LEGACY_SCHEMA = T.StructType([
    T.StructField(S.GRADE4_LEGACY_NAMES.get(f.name, f.name), f.dataType, True)
    for f in S.GRADE4_RESULT_SCHEMA.fields])


def write_grade4_results_legacy(spark: SparkSession, root: str, table_root: str | None = None,
                                batch_id: str | None = None) -> DataFrame:
    """Appends the grade 4 scored rows to the legacy results table (37 columns, legacy names)."""
    rows = load(spark, root, "pupils_g4").where(F.col(S.DATASET_KIND) == S.KIND_PREDICTION)
    legacy = cleaning.rename(cleaning.conform(rows, S.GRADE4_RESULT_SCHEMA), S.GRADE4_LEGACY_NAMES)
    target = table_root or new_run_dir(spark, "results_grade4_legacy")
    results.append_batch(legacy, target, batch_id, GRADE4_LEGACY_SCHEMA)
    return results.read_results(spark, target, GRADE4_LEGACY_SCHEMA)


def split_rows(df: DataFrame, marks: dict[str, str]) -> DataFrame:
    """Each labelled row with the splits it belongs to, one row per split.

    train: labelled history rows; test: labelled test rows (staging included);
    subset_train and subset_test: those rows of train and test that have the
    writing mark of their cohort's moment; subset_test_fairness: test rows
    whose sensitive attributes are all known. Rows without a 0/1 label are in
    no split.
    """
    from cohortlens.functions import nan_to_null

    labelled = nan_to_null(S.LABEL).isin(0.0, 1.0)
    kind = F.col(S.DATASET_KIND)
    train = labelled & kind.isNull()
    test = labelled & kind.isin(S.KIND_TEST, S.KIND_STAGING_TEST)
    mark = F.coalesce(*[F.when(F.col("Precision") == m, nan_to_null(c)) for m, c in marks.items()]).isNotNull()
    known = F.lit(True)
    for a in S.FAIRNESS_REFERENCE:
        known = known & F.col(a).isNotNull()
    names = F.array(F.when(train, F.lit("train")), F.when(test, F.lit("test")),
                    F.when(train & mark, F.lit("subset_train")), F.when(test & mark, F.lit("subset_test")),
                    F.when(test & known, F.lit("subset_test_fairness")))
    return df.withColumn("split", F.explode(F.filter(names, lambda x: x.isNotNull())))


def split_train_test(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Splits every cohort's rows of both grades into train, test and the subset and
    fairness subsets, and stores each split as a new 'prepared' version in its grade's store."""
    store = store_root or new_run_dir(spark, "splits")
    written = []
    for subject, table, marks in ((S.GRADE4, "pupils_g4", S.GRADE4_MOMENT_MARKS), (S.GRADE6, "pupils_g6", S.GRADE6_MOMENT_MARKS)):
        rows = split_rows(load(spark, root, table), marks)
        summary = datasets.write_version(rows, datasets.dataset_root(store, subject), "prepared", None, COHORT)
        written.append(summary.select(F.lit(subject).alias("sujet"), "*"))
    return written[0].unionByName(written[1])


def infer_raw_types(spark: SparkSession, files_root: str, schema: T.StructType = S.GRADE4_SCHEMA,
                    subject: str = S.GRADE4) -> DataFrame:
    """The type that the values of each column of the raw cohort files suggest, beside the declared one."""
    declared = F.create_map(*[F.lit(x) for f in schema.fields for x in (f.name, f.dataType.simpleString())])
    found = C.inferred_types(C.records(C.read_lines(spark, files_root, recursive=True, glob=f"{subject}_*_raw.csv")))
    return found.withColumn("declared_type", declared[F.col("column_name")]).select(
        "column_name", "n_values", "inferred_type", "declared_type",
        (F.col("inferred_type") == F.col("declared_type")).alias("agrees"), "loses_zeros")


def load_delivered_files(spark: SparkSession, root: str, out_root: str | None = None, schema: T.StructType = S.GRADE4_SCHEMA) -> DataFrame:
    """Loads the latest delivery of each cohort file, as typed records with their file and place in it.

    Of deliveries with one file name the latest counts, then the highest id.
    ``{out_root}/rejected=false`` holds the accepted records; under
    ``rejected=true`` lie those with a value of another type or another number of
    fields, with their file, place, text and the reason.
    """
    target = out_root or new_run_dir(spark, "delivered-files")
    deliveries = load(spark, root, "cohort_files")
    latest = deliveries.groupBy("file_name").agg(F.max(F.struct("received_at", "delivery_id")).alias("d")).select("d.delivery_id")
    files = deliveries.join(latest, "delivery_id", "left_semi")
    rows = C.records(C.lines_of_texts(files, "file_name", "delivery_id", "content"))
    typed = C.typed_rows(rows, C.file_headers(rows), schema, lenient=False)
    columns = ["file_name", "record_no", *schema.fieldNames()]
    loaded = typed.select(F.col("_file_name").alias("file_name"), F.col("record_no").cast("long").alias("record_no"), *schema.fieldNames(),
                          F.col("_reason").alias("reason"), F.col("_record").alias("record"), F.col("_rejected").alias("rejected"))
    loaded.write.partitionBy("rejected").parquet(target)
    return spark.read.schema(loaded.schema).parquet(target).where("NOT rejected").select(*columns)


def store_versions_concurrently(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One job per school year stores its grade 4 rows, all at the same time and into one store.

    Returns the version that each year's job got for each of its cohorts.
    """
    store = store_root or new_run_dir(spark, "shared-datasets")
    rows = load(spark, root, "pupils_g4")
    years = [r[0] for r in rows.select("Annee").distinct().collect()]

    def write(year: str | None) -> DataFrame:
        written = datasets.write_version(rows.where(F.col("Annee").eqNullSafe(F.lit(year))), store, "raw", "none", COHORT)
        return written.select(*COHORT, F.lit(year).cast("string").alias("Annee"), "version", "n_rows")

    with ThreadPoolExecutor(max(1, len(years))) as jobs:
        return reduce(DataFrame.unionByName, jobs.map(write, years))


def publish_scores_in_batches(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Sends each run's scores to the results table, runs in ascending order; a pupil's latest score stays.

    Returns how many pupils each batch inserted, replaced and left alone.
    """
    table = table_root or new_run_dir(spark, "published-scores")
    scores = load(spark, root, "model_scores")
    for run in sorted(r[0] for r in scores.select("run_no").distinct().collect()):
        results.merge_batch(scores.where(F.col("run_no") == run), table, str(run), SCORE_KEY, ["scored_at", "score_id"])
    return results.sent_batches(spark, table).select(F.col("batch").cast("long").alias("run_no"), "n_inserted", "n_replaced", "n_ignored")
