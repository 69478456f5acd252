"""The run plan of cohort jobs: what is left to ingest or train, and progress.

Flags and exit codes are compared as exact text: ' 1', '' and null are not
'1', so a row with such a flag stays pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S

KEY = S.PLAN_KEY


def _is(c: str, value: str) -> Column:
    return F.col(c).eqNullSafe(F.lit(value))


def pending_ingest(plan: DataFrame) -> DataFrame:
    """Cohorts with no plan row whose ingestion flag is exactly '1'."""
    done = plan.groupBy(*KEY).agg(F.max(_is("IN_est_fait", "1")).alias("_done"))
    return done.where(~F.col("_done")).select(*KEY)


def pending_train(plan: DataFrame) -> DataFrame:
    """Cohorts eligible for training and prediction in a normal and an imputation run.

    A row is pending unless its training flag is '1'. A normal run also skips
    it when ingestion is '0', or '1' with an exit code other than 'Complete'.
    """
    tp_pending = ~_is("TP_est_fait", "1")
    skip = _is("IN_est_fait", "0") | (_is("IN_est_fait", "1") & ~_is("IN_code_sortie", S.STATUS_COMPLETE))
    out = plan.groupBy(*KEY).agg(F.max(tp_pending & ~skip).alias("eligible_normal"),
                                 F.max(tp_pending).alias("eligible_imputation"))
    return out.where(F.col("eligible_normal") | F.col("eligible_imputation"))


def stage_state(prefix: str) -> Column:
    done = _is(f"{prefix}_est_fait", "1")
    return (F.when(done & _is(f"{prefix}_code_sortie", S.STATUS_COMPLETE), F.lit("done"))
            .when(done, F.lit("failed")).otherwise(F.lit("pending")))


def status_summary(plan: DataFrame) -> DataFrame:
    """Cohorts per subject, year and (ingestion, training) state."""
    rows = plan.dropDuplicates().select(
        "sujet", "prediction_pour_annee", "no_organisme", "prediction_numero",
        stage_state("IN").alias("in_state"), stage_state("TP").alias("tp_state"))
    return rows.groupBy("sujet", "prediction_pour_annee", "in_state", "tp_state").agg(
        F.count_distinct(F.struct("no_organisme", "prediction_numero")).alias("n"))


STATE_FIELDS = ["est_fait", "code_sortie", "id_serie", "date_execution"]


def merge_states(plan: DataFrame, states: DataFrame) -> DataFrame:
    """Plan rows with polled run states merged in.

    ``states`` holds (plan key, stage 'IN' or 'TP', est_fait, code_sortie,
    id_serie, date_execution, polled_at); the latest poll per key and stage
    replaces that stage's fields, other rows and fields stay as they were.
    """
    latest = states.groupBy(*KEY, "stage").agg(
        F.max(F.struct("polled_at", *STATE_FIELDS)).alias("_s"))
    wide = latest.groupBy(*KEY).agg(*[
        F.max(F.when(F.col("stage") == st, F.col("_s"))).alias(f"_{st}") for st in ("IN", "TP")])
    renamed = wide.select(*[F.col(k).alias(f"_k_{k}") for k in KEY], "_IN", "_TP")
    cond = None
    for k in KEY:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = plan.join(renamed, cond, "left")
    out = []
    for c in plan.columns:
        stage, _, field = c.partition("_")
        if stage in ("IN", "TP") and field in STATE_FIELDS:
            polled = F.col(f"_{stage}")
            out.append(F.when(polled.isNotNull(), polled[field]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def plan_versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The plan versions under ``root`` and whether each was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in fs.listStatus(path)] if fs.exists(path) else []
    return {int(f.getName().split("=", 1)[1]): fs.exists(f.suffix("/_SUCCESS"))
            for f in folders if f.getName().startswith("version=")}


def latest_plan_version(spark: SparkSession, root: str) -> int:
    """The highest complete plan version; 0 if there is none."""
    return max((v for v, complete in plan_versions(spark, root).items() if complete), default=0)


def rewrite_plan(merged: DataFrame, root: str) -> int:
    """Stores the merged plan as the next version under ``root`` and returns it.

    Earlier versions stay; a stopped batch restarts from the latest version.
    """
    version = max(plan_versions(merged.sparkSession, root), default=0) + 1
    merged.write.parquet(f"{root}/version={version}")
    return version


def latest_plan(spark: SparkSession, root: str) -> DataFrame:
    """The highest stored plan version."""
    return spark.read.parquet(f"{root}/version={latest_plan_version(spark, root)}")


# Plan key columns and the cohort columns of the pupil tables they name.
PLAN_TO_COHORT = {"no_organisme": "Organisme", "prediction_pour_annee": "AnneePrediction",
                  "prediction_numero": "Precision"}


def pending_rows(df: DataFrame, plan: DataFrame, stage: str, subject: str,
                 imputation: bool = False) -> DataFrame:
    """Rows of ``df`` whose cohort still needs ``stage`` ('ingest' or 'train') for ``subject``.

    The pending cohorts are a small aggregate of the plan; a semi join keeps
    the data rows of those cohorts, so finished cohorts are never processed again.
    """
    if stage == "ingest":
        todo = pending_ingest(plan)
    elif stage == "train":
        col = "eligible_imputation" if imputation else "eligible_normal"
        todo = pending_train(plan).where(F.col(col))
    else:
        raise ValueError("stage is 'ingest' or 'train'")
    keys = todo.where(F.col("sujet") == subject).select(
        *[F.col(k).alias(v) for k, v in PLAN_TO_COHORT.items()])
    return df.join(keys, list(PLAN_TO_COHORT.values()), "left_semi")
