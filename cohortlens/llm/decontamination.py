"""Benchmark decontamination: short test items found inside long documents.

An item counts as leaked if a document contains at least ``CONTAINMENT`` of its
word shingles. Items are partitioned by size, and every partition has a signature
length of its own: the smallest shingle hashes of an item, one more than it may
miss. A document that contains the item therefore contains at least one hash of its
signature, however long the document is, so looking up the documents' shingles
among the signatures finds every leak. The shingles themselves then verify each find.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

SHINGLE, CONTAINMENT = 5, 0.8
#: Shorter items, such as a bare "yes", are found in texts that have nothing to do with the benchmark.
LEAST_WORDS = 8


def words(text: str | Column) -> Column:
    """The runs of letters and digits of a text in lower case; null gives none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words_column: str, width: Column) -> Column:
    """The distinct word sequences of ``width`` words."""
    n, column = F.size(words_column), F.col(words_column)
    starts = F.when(n >= width, F.sequence(F.lit(1), n - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.array_join(F.slice(column, at, width), " ")))


def shingle_hashes(hashes_column: str, width: int) -> Column:
    """Hashes of the word sequences of ``width`` words, from the hashes of the words."""
    n, column = F.size(hashes_column), F.col(hashes_column)
    starts = F.when(n >= width, F.sequence(F.lit(0), n - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(*(F.get(column, at + k) for k in range(width))))


def hash_of_shingle(shingle: Column) -> Column:
    """The hash that :func:`shingle_hashes` gives the same words; words that aren't there leave it unchanged."""
    of_words = F.split(shingle, " ")
    return F.xxhash64(*(F.when(F.get(of_words, F.lit(k)).isNotNull(), F.xxhash64(F.get(of_words, F.lit(k)))) for k in range(SHINGLE)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", containment: float = CONTAINMENT,
               least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each document and test item found in it: ``id_column``, ``item_column``, ``containment``
    (share of the item's shingles in the document) and ``n_shingles`` (of the item).

    An item of fewer than ``least_words`` words is never found; :func:`short_items`
    lists them. If shorter ones are asked for, fewer than five words are one shingle. Rows of equal id count as one document and equal
    item ids as one item, with the largest containment; null ids are ids like any other.
    """
    items = benchmark.select(F.col(item_column).alias("item"), words(item_text_column).alias("words")).where(F.size("words") >= max(1, least_words))
    items = items.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE)))
    items = stored(items.select("item", "width", "words", shingles("words", F.col("width")).alias("item_shingles")).distinct(), "benchmark-items")
    widths = [r[0] for r in items.select("width").distinct().collect()]
    if not widths:
        widths = [SHINGLE]

    # Partition k holds items of 2^k to 2^(k+1) - 1 shingles; the largest sets how many may be missing.
    n = F.size("item_shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1
    length = (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int")
    hashed = F.array_sort(F.transform(F.col("item_shingles"), hash_of_shingle))
    signatures = stored(items.select("item", F.explode(F.slice(hashed, F.lit(1), length)).alias("hash")), "benchmark-signatures")

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    hashes = texts.select("id", F.transform(words("text"), lambda w: F.xxhash64(w)).alias("hashes"))
    probes = hashes.select("id", F.explode(F.concat(*(shingle_hashes("hashes", w) for w in widths))).alias("hash"))
    candidates = stored(probes.join(signatures, "hash").select("id", "item").distinct(), "leak-candidates")

    suspects = candidates.select(F.col("id").alias("suspect")).distinct()
    held = texts.join(suspects, F.col("id").eqNullSafe(F.col("suspect")), "left_semi").select(F.col("id").alias("holder"), words("text").alias("held"))
    pairs = (candidates.join(held, F.col("id").eqNullSafe(F.col("holder")))
             .join(items.withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of"))))
    shared = F.size(F.array_intersect("item_shingles", shingles("held", F.col("width"))))
    return (pairs.select("id", "item", (shared / F.size("item_shingles")).alias("containment"), F.size("item_shingles").cast("long").alias("n_shingles"))
            .where(F.col("containment") >= containment).groupBy("id", "item").agg(F.max(F.struct("containment", "n_shingles")).alias("found"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "found.*"))


def short_items(benchmark: DataFrame, text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The test items with too few words to be told from ordinary text, which :func:`find_leaks` doesn't look for."""
    return benchmark.where(F.size(words(text_column)) < least_words)


def drop_leaked(documents: DataFrame, leaks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` without those that :func:`find_leaks` names."""
    leaked = leaks.select(F.col(id_column).alias("_leaked")).distinct()
    return documents.join(leaked, documents[id_column].eqNullSafe(leaked["_leaked"]), "left_anti")
