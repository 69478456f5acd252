"""Lines that repeat across documents, kept in one document only.

A first pass sets the hash of every line in two Bloom filters: one for lines seen
once, one for lines seen again. Only lines that the second filter knows may repeat;
they alone are shuffled, as 16-byte digests, to count their documents exactly and
to choose the document that keeps them. A full filter sends more lines that way
and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import bounded, stored

#: A filter is this many 64-bit words (32 MB); a line sets ``PROBES`` bits of one word.
WORDS, PROBES = 1 << 22, 4
MIN_CHARACTERS, MIN_DOCUMENTS = 20, 3
_ASCII_SPACE = b" \t\n\v\f\r"


def line_keys(text: str, min_characters: int) -> Iterator[tuple[int, bytes]]:
    """Number and digest of each line that is long enough. Lines are compared without ASCII white
    space at their ends and with A-Z in lower case."""
    for n, line in enumerate(text.encode().lower().split(b"\n")):
        line = line.strip(_ASCII_SPACE)
        if len(line) >= min_characters and (line.isascii() or len(line.decode()) >= min_characters):
            yield n, xxhash.xxh3_128_digest(line)


def place_in_filter(key: bytes) -> tuple[int, int]:
    """The filter word of a digest and the bits it sets there, as a signed number."""
    h, bits = int.from_bytes(key[:8], "little"), 0
    for n in range(PROBES):
        bits |= 1 << (h >> 6 * n & 63)
    return (h >> 32) % WORDS, bits - (bits >> 63 << 64)


def _merge(rows: Iterable[tuple[int, int, int]]) -> tuple[dict[int, int], dict[int, int]]:
    """Words of both filters together: bits set twice, in one part or in two, are in the second."""
    once: dict[int, int] = {}
    twice: dict[int, int] = {}
    for word, new, again in rows:
        old = once.get(word, 0)
        once[word] = old | new
        if again := again | old & new:
            twice[word] = twice.get(word, 0) | again
    return once, twice


def repeated_filter(texts: DataFrame, min_characters: int = MIN_CHARACTERS) -> Broadcast:
    """The filter of lines seen more than once in the one text column of ``texts``. Each task sends the
    words it set, each word is merged in one place, and at most ``WORDS`` of them reach the driver."""

    def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (key for b in bounded(batches) for text in b.column(0).to_pylist() for _, key in line_keys(text or "", min_characters))
        yield from words(*_merge((*place_in_filter(key), 0) for key in keys))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from words(*_merge(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)))

    def words(once: dict[int, int], twice: dict[int, int]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(once, pa.int32()), pa.array(once.values(), pa.int64()),
                                          pa.array([twice.get(w, 0) for w in once], pa.int64())], ["word", "once", "twice"])

    kind = "word int, once long, twice long"
    found = texts.mapInArrow(part, kind).repartition("word").mapInArrow(merge, kind).where("twice <> 0").select("word", "twice").toArrow()
    table = np.zeros(WORDS, np.int64)
    table[found.column("word").to_numpy()] = found.column("twice").to_numpy()
    return texts.sparkSession.sparkContext.broadcast(table)


def drop_repeated_lines(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS, counts: bool = True) -> DataFrame:
    """``df`` without the lines that occur in ``min_documents`` documents or more, except in the document of
    the largest id that has them; with ``n_lines`` (before) and ``n_dropped`` unless ``counts`` is false.

    Documents are told apart by id: rows of equal id count once, and all rows with a
    null id count as one document that never keeps a repeated line. Shorter lines
    always stay. A null text counts as one empty line.
    """
    if taken := {"n_lines", "n_dropped"} & set(df.columns if counts else ()):
        raise ValueError(f"the table already has the columns {sorted(taken)}")
    texts = df.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    seen = repeated_filter(texts.select("text"), min_characters)

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows, lines, keys = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for line, key in line_keys(text or "", min_characters):
                    word, bits = place_in_filter(key)
                    if int(seen.value[word]) & bits == bits:
                        rows.append(row)
                        lines.append(line)
                        keys.append(key)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(lines, pa.int32()), pa.array(keys, pa.binary())],
                                             ["id", "version", "line", "key"])

    kind = df.schema[id_column].dataType.simpleString()
    suspect = stored(texts.mapInArrow(suspects, f"id {kind}, version long, line int, key binary"), "repeated-lines")
    repeated = (suspect.groupBy("key").agg(F.count_distinct(F.struct("id")).alias("n"), F.max("id").alias("keeper"))
                .where(F.col("n") >= min_documents).select("key", "keeper"))
    repeated = stored(repeated, "repeated-keys")  # a join right after the grouping would keep a common line's rows in one task
    dropped = (suspect.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("line").alias("_lines")))
    lines = F.split(F.coalesce(text_column, F.lit("")), "\n")
    gone = dropped["_lines"]
    kept = F.filter(lines, lambda _, n: ~F.array_contains(gone, n))
    joined = df.join(dropped, df[id_column].eqNullSafe(dropped["_id"]) & (F.xxhash64(df[text_column]) == dropped["_version"]), "left")
    numbers = [F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped")]
    return joined.select(*(F.when(gone.isNull(), F.coalesce(text_column, F.lit(""))).otherwise(F.array_join(kept, "\n")).alias(c)
                           if c == text_column else df[c] for c in df.columns), *(numbers if counts else ()))
