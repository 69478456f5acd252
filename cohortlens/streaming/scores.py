"""Streams of model score deliveries: late-delivery counts and running confusion counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.functions import nan_to_null, utc_day
from cohortlens.operators.joins import null_safe_join
from cohortlens.operators.scores import PUPIL, scored_confusion
from cohortlens.streaming import snapshots

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("sujet", T.StringType()),
    T.StructField("Organisme", T.StringType()), T.StructField("AnneePrediction", T.StringType()),
    T.StructField("Precision", T.StringType()), T.StructField("Fiche", T.StringType()),
    T.StructField("methode", T.StringType()), T.StructField("run_no", T.LongType()),
    T.StructField("PredictionProbabilite", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
])

DAY_MICROS = 86_400_000_000


def score_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The deliveries under ``source``: a single Parquet file or a folder of part files."""
    r = spark.readStream.schema(SCORE_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def late_deliveries(stream: DataFrame) -> DataFrame:
    """Deliveries per method and UTC scoring day, late ones (received more than 24
    hours after scoring) and those never received.

    Copies of a delivery share its score id and count once: the de-duplication
    keeps every score id seen in the state store, so a copy is recognised
    however late it arrives.
    """
    d = stream.dropDuplicates(["score_id"])
    gap = F.unix_micros("received_at") - F.unix_micros("scored_at")
    return d.groupBy("methode", utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(gap > DAY_MICROS).alias("n_late"),
        F.count_if(F.col("received_at").isNull()).alias("n_no_receipt"))


def run_late_deliveries(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Processes every available delivery and returns the counts table.

    The aggregate is small (methods x days), so each micro-batch writes it
    whole as its own snapshot; state and source progress live in ``checkpoint``.
    """
    counts = late_deliveries(score_stream(spark, source, files_per_batch))
    q = (counts.writeStream.outputMode("complete")
         .foreachBatch(lambda df, epoch: snapshots.write_snapshot(df, sink, epoch))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return snapshots.latest_snapshot(spark, sink)


PUPIL_METHOD = [*PUPIL, "methode"]


def latest_scores(stream: DataFrame) -> DataFrame:
    """Each pupil's latest delivery per method: the latest scored_at, then the highest score id.

    The state store holds that one delivery per pupil. A copy or an older run
    that arrives late changes nothing, whatever the order of arrival.
    """
    delivery = F.struct("scored_at", "score_id", nan_to_null("PredictionProbabilite").alias("probability"))
    return stream.groupBy(*PUPIL_METHOD).agg(F.max(delivery).alias("latest"))


COUNT_KEY = ["methode", "Organisme", "AnneePrediction", "Precision"]
COUNTS = ["tn", "fp", "fn", "tp"]
#: After so many micro-batches their scores are merged into one table.
MERGE_AFTER = 16


def last_counted(rows: DataFrame) -> DataFrame:
    """The score and label with which each pupil was counted last, per method."""
    return rows.groupBy(*PUPIL_METHOD).agg(F.max("counted").alias("counted"))


def counted_before(spark: SparkSession, root: str, epoch: int) -> tuple[DataFrame | None, int]:
    """The scores counted before micro-batch ``epoch``, and how many micro-batches came since the last merge.

    Reads the last merged table and the micro-batches after it, never those that it holds already.
    """
    merged = [e for e in snapshots.epochs(spark, os.path.join(root, "merged")) if e < epoch][-1:]
    since = [e for e in snapshots.epochs(spark, os.path.join(root, "changed")) if max(merged, default=-1) < e < epoch]
    paths = [snapshots.path(os.path.join(root, kind), e) for kind, of in (("merged", merged), ("changed", since)) for e in of]
    return (last_counted(spark.read.parquet(*paths)) if paths else None), len(since)


def count_changes(changed: DataFrame, before: DataFrame | None, counts: DataFrame | None, threshold: float) -> DataFrame:
    """``counts`` with the scores of ``changed`` added and those taken back with which the same pupils were counted before."""

    def counted(rows: DataFrame) -> DataFrame:
        scored = rows.select(*PUPIL_METHOD, "counted.probability", "counted.label")
        return scored_confusion(scored.where(F.col("probability").between(0.0, 1.0) & F.col("label").isNotNull()), COUNT_KEY, threshold)

    parts = counted(changed)
    if before is not None:
        replaced = null_safe_join(before, changed.select(PUPIL_METHOD), PUPIL_METHOD, "left_semi")
        parts = parts.unionByName(counted(replaced).select(*COUNT_KEY, *((-F.col(c)).alias(c) for c in COUNTS)))
    if counts is not None:
        parts = parts.unionByName(counts)
    summed = parts.groupBy(*COUNT_KEY).agg(*(F.sum(c).alias(c) for c in COUNTS))
    return summed.where(" + ".join(COUNTS) + " > 0")


def run_score_confusion(spark: SparkSession, source: str, labels: DataFrame, checkpoint: str,
                        sink: str, threshold: float = 0.5, subject: str = S.GRADE4,
                        files_per_batch: int | None = None, merge_after: int = MERGE_AFTER) -> DataFrame:
    """Running confusion counts per method and cohort over the latest score of each pupil of ``subject``.

    A micro-batch stores the scores that it changed and updates the counts of the
    one before: it takes back what those pupils were counted with and adds the
    new scores. No clock is involved and a replayed micro-batch starts from the
    same earlier ones, so a restart cannot change the result. ``labels`` is
    (sujet, cohort keys, Fiche, label) with one label per pupil. A label that
    changes between two runs takes effect with the pupil's next delivery.
    """
    deliveries = score_stream(spark, source, files_per_batch).where(F.col("sujet") == subject)
    scores_root, counts_root = os.path.join(sink, "scores"), os.path.join(sink, "counts")
    changed_root, merged_root = os.path.join(scores_root, "changed"), os.path.join(scores_root, "merged")

    def per_batch(latest: DataFrame, epoch: int) -> None:
        counted = F.struct(F.lit(epoch).cast("long").alias("epoch"), F.col("latest.probability").alias("probability"), "label")
        snapshots.write_snapshot(latest.join(labels, PUPIL, "left").select(*PUPIL_METHOD, counted.alias("counted")), changed_root, epoch)
        changed = spark.read.parquet(snapshots.path(changed_root, epoch))
        before, since = counted_before(spark, scores_root, epoch)
        snapshots.write_snapshot(count_changes(changed, before, snapshots.latest_snapshot(spark, counts_root, epoch), threshold), counts_root, epoch)
        if before is not None and since + 1 >= merge_after:
            snapshots.write_snapshot(last_counted(before.unionByName(changed)), merged_root, epoch)

    q = (latest_scores(deliveries).writeStream.outputMode("update").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return snapshots.latest_snapshot(spark, counts_root)
