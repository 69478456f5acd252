"""URL filter: a blocked Bloom filter in front of an exact join.

The list names canonical URLs: a host and the beginning of a path, each with a
verdict. An entry holds for its host, all subdomains and every path that begins
with its own. A page's URL is looked up under each host suffix and each listed
path length; the Bloom filter drops nearly all of these keys, and the few that
pass are joined with the list itself, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is one 64-bit word; every key sets this many of its bits.
PROBES = 4
#: Words in the filter: 8 MB, a false hit in a thousand for about four million entries. More entries only send more keys to the join.
WORDS = 1 << 20


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def bloom_bits(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word of each key and the bits it sets there."""
    h = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
    bits = np.zeros(len(h), np.uint64)
    for n in range(PROBES):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * n)) & np.uint64(63))
    return (h >> np.uint64(32)) % np.uint64(WORDS), bits


def build_filter(listed: DataFrame, key_column: str) -> Broadcast:
    """The filter over all listed keys, put together by Spark; at most ``WORDS`` words reach the driver."""

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bits = bloom_bits(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int32)), pa.array(bits.view(np.int64))], ["word", "bits"])

    found = (listed.select(key_column).where(F.col(key_column).isNotNull()).mapInArrow(words, "word int, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(WORDS, np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return listed.sparkSession.sparkContext.broadcast(table)


def judge(pages: DataFrame, listed: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest listed entry that fits, else null) and ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict``. An entry with a null is ignored;
    of equal entries with different verdicts, ``block`` holds. A URL that no entry
    fits, an empty one among them, gets ``default``. Repeated pages stay repeated.
    """
    if taken := {"host", "path", "rule", "verdict"} & set(pages.columns):
        raise ValueError(f"the table already has the columns {sorted(taken)}")
    entries = (listed.dropna(subset=["host", "path", "verdict"]).groupBy(F.concat("host", "path").alias("rule"))
               .agg(F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("path_length")))
    lengths = sorted(r[0] for r in entries.select("path_length").distinct().collect())
    bloom = build_filter(entries, "rule")

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, keys = [], []
            for n, (host, path) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                labels = host.split(".")
                for suffix in [".".join(labels[k:]) for k in range(len(labels))]:
                    for length in lengths:
                        if length <= len(path):
                            owner.append(n)
                            keys.append(suffix + path[:length])
            word, bits = bloom_bits(keys)
            hit = np.flatnonzero(bloom.value[word.astype(np.int64)] & bits == bits)
            rows = pa.array(np.array(owner, np.int64)[hit])
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns), pa.array([keys[k] for k in hit], pa.string())],
                                             ["host", "path", "rule"])

    host, path = split_url(url_column)
    pages = pages.withColumns({"host": host, "path": path})
    fits = pages.select("host", "path").where("host <> ''").distinct().mapInArrow(look_up, "host string, path string, rule string").join(entries, "rule")
    longest = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("fit"))
    return (pages.join(longest, ["host", "path"], "left")
            .select(*pages.columns, F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict")))
