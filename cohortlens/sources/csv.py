"""Delimited cohort files: typed reads by header name and cohort keys from file names."""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import cut_lineage, stored
from cohortlens.sources import folders

# Cohort file names: {subject}_{organisation}_{year}_{moment}_{kind}.csv, and
# prediction files {subject}_{method}_{organisation}_{year}_{moment}_prediction.csv.
# Groups: 1 subject, 2 method (prediction files only), 3 organisation, 4 year,
# 5 moment, 6 kind.
COHORT_FILE_PATTERN = (r"^(ERE[0-9]+P)_(?:([A-Za-z][A-Za-z0-9]*(?:_[A-Za-z][A-Za-z0-9]*)*)_)?"
                       r"([0-9]+)_([0-9]{4})_([0-9]+)_(raw_label|raw|prediction)\.csv$")
COHORT_FILE_GLOB = "ERE*P_*.csv"

#: Bytes up to which one task reads a whole file.
WHOLE_FILE = 64 << 20
LINE_END = "\n"
#: A field in quotes, where doubled quotes stand for one, and any field with the comma before it.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf",({QUOTED}(?=,|\z)|[^,]*+)"
#: The same for Python, where \\Z is the end.
PYTHON_FIELD, WHOLE_QUOTED = re.compile(FIELD.replace(r"\z", r"\Z")), re.compile(QUOTED)
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: Number types of columns: their bits if whole, and their type in Arrow.
NUMBERS = {"double": (None, pa.float64()), "bigint": (64, pa.int64()), "int": (32, pa.int32())}
SPACES = "".join(map(chr, range(33)))


def file_keys(file_name: Column) -> dict[str, Column]:
    """sujet, methode, Organisme, AnneePrediction, Precision and kind parsed from a file name."""
    names = ["sujet", "methode", "Organisme", "AnneePrediction", "Precision", "kind"]
    return {n: F.nullif(F.regexp_extract(file_name, COHORT_FILE_PATTERN, k + 1), F.lit(""))
            for k, n in enumerate(names)}


def lines_of(source: DataFrame) -> DataFrame:
    """The lines of a read or stream of text files, with the file and the part of it each comes from."""
    return source.select(
        "value", F.col("_metadata.file_name").alias("_file_name"), F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_block_start").alias("_block_start"))


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = False, glob: str | None = None) -> DataFrame:
    r = spark.read.option("recursiveFileLookup", recursive).option("lineSep", LINE_END)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return lines_of(r.text(path))


def lines_of_texts(texts: DataFrame, name: str, key: str, content: str) -> DataFrame:
    """The lines of files whose whole text is in the column ``content``. ``key`` tells files of equal name apart."""
    return texts.select(F.col(name).alias("_file_name"), F.col(key).cast("string").alias("_file_path"), F.lit(0).cast("long").alias("_block_start"),
                        F.explode(F.split(content, LINE_END, -1)).alias("value"))


NUMBERED = "value string, _file_name string, _file_path string, _block_start long, _row long, _odd int, _open int, _blank boolean, _begun0 long, _begun1 long"


def _count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line its place in its part of a file, whether it has an odd number of quotes, whether a quote is
    open before it, and how many records began up to it: in a part that begins outside quotes, and in one that begins inside.

    A task gets the lines of a part one after the other, so these are running sums.
    """
    part, totals = None, [0] * 4
    for batch in batches:
        if not batch.num_rows:
            continue
        value, _, path, block = batch.columns[:4]
        odd = pc.count_substring(value, '"').to_numpy(zero_copy_only=False).astype(np.int64) & 1
        blank = pc.is_in(value, value_set=pa.array(["", "\r"], value.type)).to_numpy(zero_copy_only=False)
        other = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], other]))
        lengths = np.diff(np.append(starts, len(odd)))
        carried = totals if (path[0].as_py(), block[0].as_py()) == part else [0] * 4

        def running(x: np.ndarray, k: int, starts: np.ndarray = starts, lengths: np.ndarray = lengths, carried: list[int] = carried) -> np.ndarray:
            total = np.cumsum(x)
            base = total[starts] - x[starts]
            base[0] -= carried[k]
            return total - np.repeat(base, lengths)

        quotes = running(odd, 0)
        is_open = (quotes - odd) & 1
        sums = [quotes, running(np.ones_like(odd), 1), *[running(((is_open == k) & ~blank).astype(np.int64), 2 + k) for k in (0, 1)]]
        part, totals = (path[-1].as_py(), block[-1].as_py()), [int(x[-1]) for x in sums]
        added = [sums[1], odd.astype(np.int32), is_open.astype(np.int32), blank, *sums[2:]]
        names = ["value", "_file_name", "_file_path", "_block_start", "_row", "_odd", "_open", "_blank", "_begun0", "_begun1"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, added)], names=names)


def _counted(lines: DataFrame) -> DataFrame:
    return lines.select("value", "_file_name", "_file_path", "_block_start").mapInArrow(_count_lines, NUMBERED)


def _part_records(counted: DataFrame) -> DataFrame:
    """For each part of a file whether it begins inside quotes, the records that begin in it, and those in the parts before it."""
    parts = Window.partitionBy("_file_path").orderBy("_block_start").rowsBetween(Window.unboundedPreceding, -1)
    return (counted.groupBy("_file_path", "_block_start").agg(F.sum("_odd").alias("_odds"), F.max("_begun0").alias("_begun0"), F.max("_begun1").alias("_begun1"))
            .withColumn("_inside", F.coalesce(F.sum("_odds").over(parts), F.lit(0)) % 2)
            .withColumn("_records", F.when(F.col("_inside") == 0, F.col("_begun0")).otherwise(F.col("_begun1")))
            .select("_file_path", "_block_start", "_inside", "_records", F.coalesce(F.sum("_records").over(parts), F.lit(0)).alias("_earlier")))


def records(lines: DataFrame) -> DataFrame:
    """The records of delimited files: ``value`` is the record's text and ``record_no`` its place, 0 for the header.

    Line breaks inside quotes belong to their field; lines end with CRLF or LF;
    empty lines are no records. A file whose last quote is never closed ends in
    one long record.

    A line begins a record unless an odd number of quotes stands before it in
    its file. Quotes are counted within each part of a file, then over the
    parts, so that a large file is read by many tasks. The files are read once:
    the counted lines are stored, and only parts after a file's first need the sums of earlier ones.
    """
    rows, key = stored(_counted(lines), "file-lines"), ["_file_name", "_file_path", "record_no"]
    later = _part_records(rows).where("_block_start > 0").drop("_records")

    def numbered(rows: DataFrame) -> DataFrame:
        rows = rows.join(F.broadcast(later), ["_file_path", "_block_start"], "left").na.fill(0, ["_inside", "_earlier"])
        outside = F.col("_open") == F.col("_inside")
        number = F.col("_earlier") + F.when(F.col("_inside") == 0, F.col("_begun0")).otherwise(F.col("_begun1")) - 1
        return rows.where(~(outside & F.col("_blank"))).select(
            "value", "_file_name", "_file_path", "_block_start", "_row", number.alias("record_no"), (~outside | (F.col("_odd") == 1)).alias("_long"))

    parts = F.array_sort(F.collect_list(F.struct("_block_start", "_row", "value")))
    # only these lines can belong to a record of several lines; the store skips most others
    quoted = numbered(rows.where("_odd = 1 OR _open = 1 OR _block_start > 0")).where("_long")
    joined = quoted.groupBy(*key).agg(F.array_join(F.transform(parts, lambda x: x["value"]), LINE_END).alias("value"))
    whole = numbered(rows).where(~F.col("_long")).select(*key, "value").unionByName(joined)
    return whole.withColumn("value", F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")))


def fields_of(record: Column) -> Column:
    """The fields of a record's text: quotes around a field are removed and doubled ones halved."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    unquoted = F.transform(found, lambda f: F.when(f.rlike(f"^{QUOTED}\\z"), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.contains(record, F.lit('"')), unquoted).otherwise(F.split(record, ","))


def file_headers(rows: DataFrame) -> DataFrame:
    """One row per file: the column ``names`` in its header and the number of data records.

    The table is small and read several times, so its lineage is cut.
    """
    key = ["_file_path", "_file_name"]
    names = F.transform(fields_of(F.regexp_replace("value", "^\ufeff", "")), lambda f: F.nullif(f, F.lit("")))
    counts = rows.groupBy(*key).agg(F.max("record_no").cast("long").alias("n_rows"))
    return cut_lineage(rows.where("record_no = 0").select(*key, names.alias("_names")).join(counts, key))


def _with_places(rows: DataFrame, headers: DataFrame, names: list[str]) -> DataFrame:
    """Every data record with the places of the columns ``names`` among its fields, as one text of numbers.

    Where each column stands is worked out once per file; a column that the file lacks has the place -1.
    """
    places = headers.select("_file_path", F.size("_names").alias("_n_columns"), F.array_join(F.transform(
        F.array(*map(F.lit, names)), lambda n: (F.array_position("_names", n) - 1).cast("string")), ",").alias("_places"))
    return rows.where("record_no > 0").join(places, "_file_path").select(
        "value", "_places", "_n_columns", "_file_name", "_file_path", F.col("record_no").cast("long"))


def _split(records: pa.Array) -> pa.ListArray:
    """The fields of records as :func:`fields_of` finds them; only records with a quote need more than a cut at each comma."""
    fields = pc.split_pattern(records, ",")
    quoted = np.flatnonzero(pc.match_substring(records, '"').to_numpy(zero_copy_only=False))
    if not len(quoted):
        return fields
    found = [[f[1:-1].replace('""', '"') if WHOLE_QUOTED.fullmatch(f) else f for f in PYTHON_FIELD.findall("," + r)]
             for r in records.take(pa.array(quoted)).to_pylist()]
    order = np.arange(len(records))
    order[quoted] = len(records) + np.arange(len(quoted))
    return pa.concat_arrays([fields, pa.array(found, fields.type)]).take(pa.array(order))


def _texts(fields: pa.ListArray, places: pa.Array, n: int) -> Iterator[pa.Array]:
    """The texts of the ``n`` wanted columns, one column after the other, by the places from :func:`_with_places`; empty ones are null."""
    starts, files = fields.offsets.to_numpy(), places.dictionary_encode()
    by_file = np.array([p.split(",") if n else [] for p in files.dictionary.to_pylist()], np.int64).reshape(-1, n or 1)
    file_of, sizes = files.indices.to_numpy(), np.diff(starts)
    for k in range(n):
        place = by_file[file_of, k]
        text = fields.values.take(pa.array(starts[:-1] + place, pa.int64(), mask=(place < 0) | (place >= sizes)))
        yield pc.if_else(pc.equal(text, ""), pa.scalar(None, text.type), text)


def _number(text: str, bits: int | None, lenient: bool) -> float | int | None:
    """The number that ``text`` holds: a whole one of so many ``bits``, or a double where that is None; else None."""
    if lenient:
        text = text.strip(SPACES)
    if bits and re.fullmatch(r"[+-]?[0-9]+" if lenient else r"-?[0-9]+", text):
        number = int(text)
    elif bits and not lenient:
        return None
    elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text) or lenient and text.lower().lstrip("+-") in ("nan", "inf", "infinity"):
        number = float(text)
        if bits:  # 9.0 is how some tools write 9 in a column with gaps
            number = int(number) if number.is_integer() else None
    else:
        return None
    return number if not bits or number is not None and -(1 << bits - 1) <= number < 1 << bits - 1 else None


def typed_rows(rows: DataFrame, headers: DataFrame, schema: T.StructType, *, lenient: bool = True) -> DataFrame:
    """Data records with each column cast to the type that ``schema`` declares for its name: text, double, int or bigint.

    Text keeps leading zeros; empty fields are null. A record with a value that
    does not parse, or with more or fewer fields than the header, is
    ``_rejected`` and ``_reason`` says why; such a value becomes null. Numbers
    are digits with an optional sign, point and exponent. ``lenient`` allows
    spaces around them and 9.0 for a whole number, and fails if a file lacks a
    declared column; otherwise that column is null. Adds ``_file_name``,
    ``_file_path``, ``record_no`` and the text of rejected records as ``_record``.
    """
    names = schema.fieldNames()
    if lenient:
        lacking = headers.select("_file_name", F.array_except(F.array(*map(F.lit, names)), "_names").alias("missing"))
        lacking = lacking.where(F.size("missing") > 0).first()
        if lacking:
            raise ValueError(f"{lacking['_file_name']} lacks declared columns: {', '.join(lacking['missing'])}")
    kinds = [f.dataType.simpleString() for f in schema.fields]
    if unknown := set(kinds) - {"string", *NUMBERS}:
        raise ValueError(f"columns of delimited files can't be of type {', '.join(sorted(unknown))}")
    by_kind = sorted(range(len(names)), key=lambda k: kinds.index(kinds[k]))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different text of a column is parsed once per batch."""
        for batch in batches:
            fields = _split(batch.column("value"))
            columns = list(_texts(fields, batch.column("_places"), len(names)))
            sizes, expected = np.diff(fields.offsets.to_numpy()), batch.column("_n_columns").to_numpy()
            reasons = {int(k): f"{sizes[k]} fields, the header has {expected[k]}" for k in np.flatnonzero(sizes != expected)}
            for k in by_kind:
                if kinds[k] == "string":
                    continue
                (bits, kind), text = NUMBERS[kinds[k]], columns[k].dictionary_encode()
                different = text.dictionary.to_pylist()
                numbers = [_number(t, bits, lenient) for t in different]
                wrong = pa.array([n is None and not (lenient and not t.strip(" ")) for n, t in zip(numbers, different, strict=True)], pa.bool_())
                columns[k] = pa.array(numbers, kind).take(text.indices)
                if pc.any(wrong).as_py():
                    for row in np.flatnonzero(wrong.take(text.indices).fill_null(False).to_numpy(zero_copy_only=False)):
                        reasons.setdefault(int(row), f"{names[k]} is not a {kinds[k]}: {text[int(row)].as_py()}")
            reason = pa.array([reasons.get(k) for k in range(batch.num_rows)], pa.string())
            rejected = reason.is_valid()
            record = pc.if_else(rejected, batch.column("value"), pa.scalar(None, batch.column("value").type))
            yield pa.RecordBatch.from_arrays([*columns, rejected, reason, *map(batch.column, ("_file_name", "_file_path", "record_no")), record], names=out.fieldNames())

    out = T.StructType([*[T.StructField(f.name, f.dataType) for f in schema.fields], T.StructField("_rejected", T.BooleanType()), *[
        T.StructField(c, T.LongType() if c == "record_no" else T.StringType()) for c in ("_reason", "_file_name", "_file_path", "record_no", "_record")]])
    return _with_places(rows, headers, names).mapInArrow(parse, out)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, *, recursive: bool = False,
                   glob: str | None = None) -> DataFrame:
    """Delimited files with a header, typed by header name, record by record; the column order may differ between files."""
    rows = records(read_lines(spark, path, recursive, glob))
    return typed_rows(rows, file_headers(rows), schema).orderBy("_file_path", "record_no")


def inferred_types(rows: DataFrame) -> DataFrame:
    """For each column of the files: its non-empty values, the narrowest of bigint, double and
    string that holds them all, and whether that type would lose leading zeros.

    One pass over the records counts the values of each kind for all columns at
    once. White space isn't trimmed, so ' 1' is text; a column without values
    has no type.
    """
    headers = file_headers(rows)
    names = sorted(r[0] for r in headers.select(F.explode("_names")).distinct().collect() if r[0])

    def count_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per column how many values there are, and how many are 64-bit integers, decimal numbers, and begin with 0 and
        another digit. Each different value of a batch is looked at once."""
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, column in zip(names, _texts(_split(batch.column("value")), batch.column("_places"), len(names)), strict=True):
                values, times = pc.value_counts(column.drop_null()).flatten()
                number = pc.match_substring_regex(values, DECIMAL)
                whole = pc.match_substring_regex(values, INTEGER)
                long = pc.and_(whole, pc.greater(pc.binary_length(values), 18)).to_numpy(zero_copy_only=False)
                whole = whole.to_numpy(zero_copy_only=False).copy()
                for k in np.flatnonzero(long):
                    whole[k] = -(1 << 63) <= int(values[k].as_py()) < 1 << 63
                kinds = [np.ones(len(values), bool), whole, number.to_numpy(zero_copy_only=False),
                         pc.match_substring_regex(values, "^0[0-9]").to_numpy(zero_copy_only=False)]
                totals[name] = totals.get(name, 0) + np.array([times.to_numpy()[k].sum() for k in kinds], np.int64)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), *map(pa.array, np.array(list(totals.values())).T)],
                                             names=["column_name", "n_values", "whole", "decimal", "zeros"])

    counts = [F.sum(c).alias(c) for c in ("n_values", "whole", "decimal", "zeros")]
    counted = _with_places(rows, headers, names).select("value", "_places").mapInArrow(count_kinds, "column_name string, n_values long, whole long, decimal long, zeros long")
    per_column = counted.groupBy("column_name").agg(*counts)
    n = F.col("n_values")
    kind = F.when(n == 0, None).when(F.col("whole") == n, "bigint").when(F.col("decimal") == n, "double").otherwise("string")
    return per_column.select("column_name", "n_values", kind.alias("inferred_type"),
                             (F.coalesce(kind != "string", F.lit(False)) & (F.col("zeros") > 0)).alias("loses_zeros"))


def _records_in(text: bytes) -> int:
    """The records of a file, its header included, by the rules of :func:`records`."""
    if b'"' in text:
        text = re.sub(rb'"[^"]*(?:"|\Z)', b"q", text)
    return sum(line not in (b"", b"\r") for line in text.split(b"\n"))


def count_data_records(spark: SparkSession, root: str, glob: str = COHORT_FILE_GLOB) -> DataFrame:
    """``file_name`` and data records (after the header) of every file under ``root`` whose name fits the
    cohort file pattern; other files aren't read, and files without a byte aren't listed.

    Tasks find the files and count their records, so the driver never holds a list of
    them. Only files of more than ``WHOLE_FILE`` bytes, which many tasks share, and
    stores that only Spark can open are read by Spark's own reader.
    """
    there = folders.open_in_tasks(spark, root)
    if there is None:
        return _counted_by_spark(spark, root, glob)
    files = folders.files_below(spark, *there).where(F.col("name").rlike(COHORT_FILE_PATTERN) & F.col("name").rlike(fnmatch.translate(glob)) & (F.col("size") > 0))
    small = folders.counted_in_tasks(files.where(F.col("size") <= WHOLE_FILE), there[0], _records_in, "n")
    counts = small.select(F.col("name").alias("file_name"), F.greatest(F.col("n") - 1, F.lit(0)).cast("long").alias("n_rows"))
    prefix = there[0].removesuffix(there[1]) if there[0].endswith(there[1]) else ""
    large = [prefix + r["path"] for r in files.where(F.col("size") > WHOLE_FILE).select("path").collect()]
    return counts.unionByName(_counted_by_spark(spark, large, glob)) if large else counts


def _counted_by_spark(spark: SparkSession, path: str | list[str], glob: str) -> DataFrame:
    counted = _part_records(_counted(read_lines(spark, path, True, glob))).groupBy("_file_path").agg((F.sum("_records") - 1).alias("n_rows"))
    return list_files(spark, path, glob).join(counted, F.col("file_path") == F.col("_file_path"), "left").select(
        "file_name", F.coalesce(F.greatest("n_rows", F.lit(0)), F.lit(0)).cast("long").alias("n_rows"))


def list_files(spark: SparkSession, root: str | list[str], glob: str = COHORT_FILE_GLOB) -> DataFrame:
    """``file_path`` and ``file_name`` of every file under ``root`` with a cohort file's name; contents aren't read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name")))
    return files.where(F.col("file_name").rlike(COHORT_FILE_PATTERN))
