"""Finds and reads files below a folder in Spark's tasks, so that no list of them passes through the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import stored

LISTED = "path string, name string, size long, is_folder boolean"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def open_in_tasks(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """``root`` with its scheme, and its path in that store, if tasks can open it as a folder; else None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    try:
        system, inside = _open(uri)
        return (uri, inside) if system.get_file_info(inside).type == fs.FileType.Directory else None
    except (OSError, ValueError, NotImplementedError):  # a store that only Spark can read
        return None


def files_below(spark: SparkSession, uri: str, folder: str) -> DataFrame:
    """``path``, ``name`` and ``size`` of every file below a folder that :func:`open_in_tasks` found, hidden ones left out as Spark does.

    Each level of folders is listed by one job, many folders at the same time.
    """
    def listing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = _open(uri)[0]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = [f for f in system.get_file_info(fs.FileSelector(path))
                         if not f.base_name.startswith(".") and (not f.base_name.startswith("_") or "=" in f.base_name)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path for f in found], pa.string()), pa.array([f.base_name for f in found], pa.string()),
                    pa.array([f.size for f in found], pa.int64()), pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())],
                    names=["path", "name", "size", "is_folder"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([(folder,)], "path string"), []
    while not folders.isEmpty():
        level = stored(folders.repartition(tasks).mapInArrow(listing, LISTED), "folder-level")
        levels.append(level.where("NOT is_folder").select("path", "name", "size"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels)


def counted_in_tasks(files: DataFrame, uri: str, count: Callable[[bytes], int], name: str) -> DataFrame:
    """``files`` with ``count`` of each file's bytes as the column ``name``; each file must fit in a task's memory."""
    def counting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = _open(uri)[0]
        for batch in batches:
            counts = []
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(path) as f:
                    counts.append(count(f.read()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, name])

    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    schema = files.select("*", F.lit(0).cast("long").alias(name)).schema
    return files.repartition(tasks).mapInArrow(counting, schema)
