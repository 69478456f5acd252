"""Raw cohort files into the versioned store, for whole folders and for streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.operators.cleaning import nan_to_null
from cohortlens.operators.joins import null_safe_join
from cohortlens.sources import csv as C
from cohortlens.sources import datasets


def store_files(lines: DataFrame, store_root: str, schema: T.StructType, batch: str | None = None) -> DataFrame:
    """Stores the typed rows of cohort files as a new raw version of each cohort.

    Cohort keys come from the file names; files with another kind of name are
    left out. Records with a value that does not parse, or with another number
    of fields than their header, are rejected, not stored. Returns one row per
    cohort: keys, version (0 if nothing was stored), data records and rejected
    ones, which are those that the store did not get.
    """
    rows = C.records(lines.where(F.col("_file_name").rlike(C.COHORT_FILE_PATTERN)))
    keys = C.file_keys(F.col("_file_name"))
    headers = C.file_headers(rows)
    typed = C.typed_rows(rows, headers, schema)
    accepted = nan_to_null(typed.where(~F.col("_rejected")).select(
        *[keys[c].alias(c) if c in S.COHORT else F.col(c) for c in schema.fieldNames()]))
    written = datasets.write_version(accepted, store_root, "raw", "none", S.COHORT, batch)
    read = headers.groupBy(*[keys[c].alias(c) for c in S.COHORT]).agg(F.sum("n_rows").alias("n_rows"))
    stored = written.select(*S.COHORT, "version", F.col("n_rows").alias("_stored"))
    return null_safe_join(read, stored, S.COHORT, "left").select(
        *S.COHORT, F.coalesce("version", F.lit(0).cast("long")).alias("version"), "n_rows",
        (F.col("n_rows") - F.coalesce("_stored", F.lit(0))).alias("n_rejected"))
