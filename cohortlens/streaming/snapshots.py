"""Small result tables kept as one snapshot per micro-batch.

Micro-batch ``e`` writes ``{root}/epoch={e}`` with overwrite; a replay of the
same micro-batch after a restart writes the same snapshot again. Readers
take the highest epoch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs with a complete snapshot (Spark's success marker present)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def path(root: str, epoch: int) -> str:
    return os.path.join(root, f"epoch={epoch}")


def write_snapshot(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(path(root, epoch))


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The last complete snapshot, or the last one of an epoch below ``before``; None if there is none."""
    done = [e for e in epochs(spark, root) if before is None or e < before]
    return spark.read.parquet(path(root, done[-1])) if done else None
