"""Client configuration source: a Parquet table or a JDBC table, typed to its eight columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas as S


def typed_config(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in S.CONFIG_TYPES])


def read_config(spark: SparkSession, path: str | None = None, *, jdbc_url: str | None = None,
                table: str | None = None, properties: dict[str, str] | None = None,
                client: str | None = None, year: str | None = None) -> DataFrame:
    """The configuration rows, all of them or one client's for one year.

    Client and year are exact text matches applied as column predicates, so
    they reach the Parquet scan or the database query; rows are never
    de-duplicated. Give either ``path`` or ``jdbc_url`` and ``table``.
    """
    if path is not None:
        df = spark.read.parquet(path)
    elif jdbc_url is not None and table is not None:
        df = spark.read.jdbc(jdbc_url, table, properties=properties or {})
    else:
        raise ValueError("give a Parquet path, or a JDBC url and table")
    if client is not None:
        df = df.where(F.col("IdClient") == F.lit(client))
    if year is not None:
        df = df.where(F.col("Annee") == F.lit(year))
    return typed_config(df)
