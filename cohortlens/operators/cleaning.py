"""Row hygiene: NaN handling, contract projection, renames, splits and checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import nan_to_null as nan_to_null_col
from cohortlens.functions import value_missing


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every floating NaN becomes null; names, types and order are kept."""
    return df.select(*[
        nan_to_null_col(f.name).alias(f.name) if _is_floating(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ])


def missing_columns(df: DataFrame, schema: T.StructType) -> list[str]:
    present = set(df.columns)
    return [f.name for f in schema.fields if f.name not in present]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to a contract: its columns in its order, each cast to its type.

    Extra columns are dropped. A missing contract column raises before any
    work is planned, so nothing is written for a bad input.
    """
    missing = missing_columns(df, schema)
    if missing:
        raise ValueError(f"input lacks contract columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place; the column order and values stay."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def split_label(df: DataFrame, key: Sequence[str], label: str,
                drop: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Feature part and label part of a pupil table, both carrying the key columns.

    The feature part keeps every column except the label and ``drop``.
    """
    dropped = {label, *drop}
    features = df.select(*key, *[c for c in df.columns if c not in dropped and c not in key])
    labels = df.select(*key, label)
    return features, labels


def null_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group and column: rows, missing values (null, or NaN for floats), has_missing.

    One aggregate computes every count; the wide result is then unpivoted, so
    the input is scanned once whatever the number of columns.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(value_missing(c, _is_floating(types[c]))).alias(f"_m{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
        for i, c in enumerate(columns)
    ])).alias("_c")
    return (wide.select(*by, "n_rows", stacked)
            .select(*by, "_c.column_name", "n_rows", "_c.n_missing")
            .withColumn("has_missing", F.col("n_missing") > 0))


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fails the job when a checked column holds a null or NaN.

    The check is folded into every output row's values, so the optimizer
    cannot prune it away.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    bad = F.lit(False)
    for c in columns:
        bad = bad | value_missing(c, _is_floating(types[c]))
    guard = F.when(bad, F.raise_error(F.lit("null value in a checked column")))
    first = df.columns[0]
    return df.withColumn(first, F.coalesce(guard.cast(types[first]), F.col(first)))


def out_of_range(c: str, low: float = 0.0, high: float = 100.0) -> Column:
    """True for a NaN value or one outside [low, high]; null values are allowed."""
    x = F.col(c)
    return F.coalesce(F.isnan(x) | (x < low) | (x > high), F.lit(False))


def with_offending_columns(df: DataFrame, columns: Sequence[str],
                           low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Adds ``offending_columns``, the names of the marks that are NaN or out of range."""
    names = F.array(*[F.when(out_of_range(c, low, high), F.lit(c)) for c in columns])
    return df.withColumn("offending_columns", F.filter(names, lambda x: x.isNotNull()))


def duplicate_report(df: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Repeated rows and conflicting versions of a record key, per group.

    Rows are compared on all columns (NaN equal to NaN, null equal to null);
    ``by`` must be part of ``key``. Three aggregations, each one collapsing
    the previous; no group is ever gathered into one task.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"),
                                  F.sum("_n").alias("_n"))
    return keys.groupBy(*by).agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_versions").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_versions") >= 2).alias("n_conflicting_keys"),
    )
