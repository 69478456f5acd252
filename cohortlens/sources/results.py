"""Results tables: appends of scored rows where one batch is stored once, and batches merged by key.

A batch is written as its own partition with dynamic partition overwrite:
writing the same batch again, after a failure or a restart, replaces that
batch's files instead of adding its rows a second time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.cleaning import conform, nan_to_null
from cohortlens.operators.joins import null_safe_join
from cohortlens.sources import commits

BATCH = "batch_id"


def content_id(df: DataFrame) -> str:
    """An id made from the rows, in any order: equal batches have equal ids, others differ."""
    n, digest = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{n}-{int(digest or 0) % 2**64:016x}"


def append_batch(df: DataFrame, root: str, batch_id: str | None, schema: T.StructType) -> None:
    """Conforms ``df`` to ``schema`` (failing before any write if a column is
    missing), stores NaN as null and writes it as batch ``batch_id``, by
    default the id of its content."""
    rows = nan_to_null(conform(df, schema))
    rows = rows.withColumn(BATCH, F.lit(batch_id or content_id(rows)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(root))


def read_results(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType(), True)])
    return spark.read.schema(full).parquet(root).select(*schema.fieldNames())


def append_jdbc(df: DataFrame, url: str, table: str, schema: T.StructType,
                properties: dict[str, str] | None = None, batchsize: int = 10000) -> None:
    """Appends conformed rows to a database table in batched inserts from every executor.

    Each partition commits on its own, so a failed job can leave part of a
    batch behind; to load exactly once, append to a staging table and move
    it in one database transaction.
    """
    rows = nan_to_null(conform(df, schema))
    (rows.write.mode("append").option("batchsize", batchsize)
         .jdbc(url, table, properties=properties or {}))


COUNTS = "n_inserted long, n_replaced long, n_ignored long"


def _latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each key's row that comes last by ``order``."""
    rest = [c for c in rows.columns if c not in (*key, *order)]
    return rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_last")).select(*key, "_last.*")


def read_merged(spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str]) -> DataFrame | None:
    """The table that :func:`merge_batch` keeps: one row for each key; None before the first batch."""
    finished = commits.entries(spark, os.path.join(root, "log"))
    if finished is None:
        return None
    folders = [os.path.join(root, "rows", r["write"]) for r in finished.select("write").collect()]
    return _latest(spark.read.parquet(*folders).drop("_new"), key, order)


def merge_batch(df: DataFrame, root: str, batch: str, key: Sequence[str], order: Sequence[str]) -> None:
    """Merges a batch into the table at ``root``: of rows with the same key the last by ``order`` stays.

    Only rows that are new or later than the table's are written, and they count
    once the log lists the write. So a batch may be sent again at any time, also
    after a stop in its middle or after later batches, and several senders may
    work at once. ``order`` must have no ties within a key but copies of a row.
    """
    spark = df.sparkSession
    log, write = os.path.join(root, "log"), f"w-{uuid.uuid4().hex}"
    rows = _latest(df, key, order)
    table = read_merged(spark, root, key, order)
    known = None if table is None else table.select(*key, F.struct(*order).alias("_known"))
    state = rows.withColumn("_known", F.lit(None)) if known is None else null_safe_join(rows, known, key, "left")
    later = F.lit(True) if known is None else F.col("_known").isNull() | (F.struct(*order) > F.col("_known"))
    seen = Observation()
    state = state.withColumn("_new", F.col("_known").isNull()).observe(seen, F.count(F.lit(1)).alias("n"))
    target = os.path.join(root, "rows", write)
    state.where(later).select(*df.columns, "_new").write.parquet(target)
    changed = dict(spark.read.parquet(target).groupBy("_new").count().collect())
    sent = commits.entries(spark, log)
    if changed or sent is None or sent.where(F.col("batch") == batch).isEmpty():
        commits.append(spark, log, write, batch=batch, n_inserted=changed.get(True, 0), n_replaced=changed.get(False, 0),
                       n_ignored=seen.get["n"] - sum(changed.values()))


def sent_batches(spark: SparkSession, root: str) -> DataFrame:
    """For each batch what its first sending did: ``n_inserted``, ``n_replaced`` and ``n_ignored`` keys."""
    sent = commits.entries(spark, os.path.join(root, "log"), f"batch string, {COUNTS}")
    if sent is None:
        return spark.createDataFrame([], f"batch string, {COUNTS}")
    return sent.groupBy("batch").agg(F.min_by(F.struct("n_inserted", "n_replaced", "n_ignored"), "entry").alias("_first")).select("batch", "_first.*")


def merge_statements(table: str, staging: str, columns: Sequence[str], key: Sequence[str], order: Sequence[str]) -> list[str]:
    """SQL that moves one batch from a staging table into a results table, to be run in one transaction with the batch's id as ``?``.

    Of staged rows with the same key the last by ``order`` counts; it is inserted, or replaces
    an earlier row. Running the statements again changes nothing. Keys must not be null.
    """
    def q(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    later = " OR ".join("(" + " AND ".join([*(f"s.{q(c)} = t.{q(c)}" for c in order[:k]), f"s.{q(o)} > t.{q(o)}"]) + ")" for k, o in enumerate(order))
    names = ", ".join(map(q, columns))
    return [
        f"MERGE INTO {q(table)} AS t USING (SELECT {names} FROM (SELECT {names}, ROW_NUMBER() OVER (PARTITION BY {', '.join(map(q, key))}"
        f" ORDER BY {', '.join(q(o) + ' DESC' for o in order)}) AS place FROM {q(staging)} WHERE {q(BATCH)} = ?) AS b WHERE place = 1) AS s"
        f" ON {' AND '.join(f't.{q(k)} = s.{q(k)}' for k in key)}"
        f" WHEN MATCHED AND ({later}) THEN UPDATE SET {', '.join(f'{q(c)} = s.{q(c)}' for c in columns if c not in key)}"
        f" WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({', '.join(f's.{q(c)}' for c in columns)})",
        f"DELETE FROM {q(staging)} WHERE {q(BATCH)} = ?",
    ]
