"""Incoming cohort files: each file is ingested once, also across restarts.

The file stream source records every file it has handed to a micro-batch in
the checkpoint, so after a stop only new files are read. Each micro-batch
stores its rows once under its own name, so a replayed micro-batch adds none.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.sources.cohort_files import store_files
from cohortlens.sources.csv import LINE_END, lines_of

BATCH = "ingest_batch"


def _write_partition(df: DataFrame, root: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(root))


@contextmanager
def _files_looked_up_together(spark: SparkSession) -> Iterator[None]:
    """Spark looks up the files of a micro-batch in a task for each file; here a task takes many of them."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_incoming_ingest(spark: SparkSession, incoming: str, checkpoint: str, store_root: str,
                        progress_root: str, schema: T.StructType = S.GRADE4_SCHEMA, subject: str = S.GRADE4,
                        bytes_per_batch: int = 1 << 30) -> None:
    """Ingests every raw cohort file now in ``incoming`` that was not ingested before.

    Accepted rows become a new raw version of their cohort in the store at
    ``store_root``; ``progress_root`` gets one row per cohort and micro-batch
    with its data lines and rejected lines. A micro-batch takes files up to
    ``bytes_per_batch``, however many they are: each has a fixed cost, which
    thousands of small files then share.
    """
    stream = (spark.readStream.option("pathGlobFilter", f"{subject}_*_raw.csv")
              .option("lineSep", LINE_END).option("maxBytesPerTrigger", bytes_per_batch).text(incoming))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        counts = store_files(batch, store_root, schema, batch=f"{checkpoint}#{epoch}")
        _write_partition(counts.withColumn(BATCH, F.lit(epoch)), progress_root)

    with _files_looked_up_together(spark):
        q = (lines_of(stream).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()


PROGRESS_SCHEMA = T.StructType([
    *[T.StructField(k, T.StringType()) for k in S.COHORT], T.StructField("version", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_rejected", T.LongType()),
    T.StructField(BATCH, T.LongType()),
])


def ingested_files(spark: SparkSession, progress_root: str) -> DataFrame:
    """Data lines ingested per cohort, from the progress table."""
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_root)
    return progress.groupBy(*S.COHORT).agg(F.sum("n_rows").cast("long").alias("n_rows"))
