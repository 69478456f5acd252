"""Toxicity by two class-conditional language models over words and pairs of words.

One model is counted on documents labelled toxic, the other on ordinary ones. Both
discount their counts and share out what that frees over all expressions of the
labelled documents, so a rare expression is about as likely under either and says
little, while one that only toxic documents use stands out. A document's rating is
the largest difference of the two log-likelihoods for any expression in it: a few
toxic words count about as much in a long text as in a short one. As a longer text
has more expressions that may stand out by chance, its rating is lowered a little.

Expressions are counted as rows of a table, so their number grows with the corpus.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import bounded, stored

DISCOUNT = 0.75
#: The smallest log ratio that makes an expression notable; a text without any notable one is rated 0.
NOTABLE = 2.5
#: Texts with more than ``SHORT`` different expressions lose ``CHANCE`` times the log of how many times more they have.
SHORT, CHANCE = 100, 0.15
#: The score of a document that lies exactly on the border between the classes, and how fast scores leave it.
BORDER_SCORE, STEEPNESS = 0.7, 6.0
#: The border where the labelled documents are all of one class.
UNFITTED_BORDER = NOTABLE
#: Scripts that don't part words by spaces (Thai to Myanmar, Khmer, kana, Han): each character is a word.
UNSPACED = ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x32000))


@dataclass(frozen=True)
class ToxicityModel:
    """``notable``: the notable expressions and their log ratios, see :func:`rate`; ``border``: the rating that parts the classes."""

    notable: Broadcast
    border: float


@cache
def _kinds() -> np.ndarray:
    """For every code point: 0 parts words, 1 is a part of a word, 2 is a word of its own."""
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)), np.uint8, 0x110000)
    for first, end in UNSPACED:
        kinds[first:end] *= 2
    return kinds


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def expressions(text: str) -> np.ndarray:
    """Hashes of the different words and pairs of neighbouring words of a text; those of pairs are odd."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[points]
    begins = kinds > 0
    begins[1:] &= (kinds[1:] == 2) | (kinds[:-1] != 1)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64)
    points, kinds = points[starts[0] :], kinds[starts[0] :]
    starts -= starts[0]
    places = np.arange(len(points)) - np.repeat(starts, np.diff(starts, append=len(points)))
    letters = _mixed(points + (places.astype(np.uint64) << np.uint64(32))) * (kinds > 0)
    words = _mixed(np.add.reduceat(letters, starts))
    pairs = _mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return np.unique(np.concatenate([words & ~np.uint64(1), pairs | np.uint64(1)]).view(np.int64))


def count_expressions(df: DataFrame, text_column: str, toxic_column: str) -> DataFrame:
    """``expression``, ``ordinary``, ``toxic``: how many documents of each class have each expression."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 8 << 20):
            texts, toxic = (c.to_pylist() for c in batch.columns)
            found = [expressions(t or "") for t in texts]
            # Both counts in one number, toxic documents in the upper half.
            ones = np.repeat(np.where(np.array(toxic, bool), 1 << 32, 1), [len(x) for x in found])
            found = np.concatenate(found)
            order = np.argsort(found)
            found, first = np.unique(found[order], return_index=True)
            counts = np.add.reduceat(ones[order], first) if len(first) else ones
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["expression", "n"])

    rows = df.select(text_column, F.col(toxic_column).cast("int")).mapInArrow(count, "expression long, n long")
    return rows.groupBy("expression").agg(F.sum("n").alias("n")).select(
        "expression", F.col("n").bitwiseAND(0xFFFFFFFF).alias("ordinary"), F.shiftright("n", 32).alias("toxic"))


def probability(count: Column, total: Column | float, kinds: Column | float, all_kinds: Column | float) -> Column:
    """Discounted relative frequency; what the discount frees is shared by all expressions of both classes.

    ``total`` is the sum of a class's counts, ``kinds`` how many expressions the class has, ``all_kinds`` how many both have.
    """
    return (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds / all_kinds) / total


def notable_expressions(counted: DataFrame) -> DataFrame:
    """The expressions that may be notable, with the log of toxic over ordinary probability: ``ratio``, and
    as ``ratio_0`` and ``ratio_1`` the ratio without one of the ordinary or the toxic documents that have it."""
    pair, totals = F.col("expression").bitwiseAND(1), Observation()
    sums = [F.coalesce(F.sum(F.when(pair == k, value)), F.lit(0)).cast("double").alias(f"{name}_{k}") for k in (0, 1) for name, value in (
        ("ordinary", F.col("ordinary")), ("toxic", F.col("toxic")), ("ordinary_kinds", (F.col("ordinary") > 0).cast("int")),
        ("toxic_kinds", (F.col("toxic") > 0).cast("int")), ("kinds", F.lit(1)))]
    # An expression of a single toxic document tells nothing about others.
    repeated = stored(counted.observe(totals, *sums).where("toxic > 1"), "toxic-expressions")
    of = totals.get

    def total(name: str) -> Column:
        return F.when(pair == 0, F.lit(max(1.0, of[f"{name}_0"]))).otherwise(F.lit(max(1.0, of[f"{name}_1"])))

    def ratio(less_ordinary: int, less_toxic: int) -> Column:
        toxic, ordinary = (probability(F.col(c) - less, total(c), total(f"{c}_kinds"), total("kinds"))
                           for c, less in (("toxic", less_toxic), ("ordinary", less_ordinary)))
        return F.log(toxic / ordinary).cast("float")

    return repeated.select("expression", ratio(0, 0).alias("ratio"), ratio(1, 0).alias("ratio_0"), ratio(0, 1).alias("ratio_1")).where(
        F.col("ratio_0") >= NOTABLE)


def rate(df: DataFrame, notable: Broadcast, text_column: str = "text", rating_column: str = "rating", toxic_column: str | None = None) -> DataFrame:
    """``df`` with the rating of each text; a null text counts as empty.

    ``notable`` holds the sorted expressions and a row of ratios for each of three uses: for documents
    that weren't counted, for ordinary and for toxic ones that were. With ``toxic_column``, the
    documents are those that were counted, and each is rated as if it had not been.
    """
    if rating_column in df.columns:
        raise ValueError(f"the table already has a column {rating_column}")
    place = df.columns.index(text_column)
    label = None if toxic_column is None else df.columns.index(toxic_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ratios = notable.value

        def rating(text: str, use: int) -> float:
            found = expressions(text)
            at = np.searchsorted(known, found)
            at = at[known.take(at, mode="clip") == found] if len(known) else at[:0]
            best = float(ratios[use, at].max(initial=0))
            return best - CHANCE * math.log(max(1, len(found) / SHORT)) if best >= NOTABLE else 0.0

        for batch in bounded(batches):
            uses = [0] * batch.num_rows if label is None else [1 + x for x in batch.column(label).to_pylist()]
            rated = [rating(t or "", use) for t, use in zip(batch.column(place).to_pylist(), uses, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rated, pa.float64())], [*batch.schema.names, rating_column])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(rating_column, T.DoubleType())]))


def find_border(bins: list[tuple[float, int, int]]) -> float:
    """The rating that separates the classes best (by F1), from (rating, ordinary, toxic) counts:
    half way between the neighbouring ratings that it parts."""
    bins = sorted(bins)
    toxic_total = sum(b[2] for b in bins)
    if not toxic_total or not sum(b[1] for b in bins):
        return UNFITTED_BORDER
    best, border, wrong, caught = -1.0, UNFITTED_BORDER, 0, 0
    for k in range(len(bins) - 1, 0, -1):
        wrong, caught = wrong + bins[k][1], caught + bins[k][2]
        f1 = 2 * caught / (toxic_total + wrong + caught)
        if f1 > best:
            best, border = f1, (bins[k][0] + bins[k - 1][0]) / 2
    return border


def fit(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id",
        text_column: str = "text", toxic_column: str = "toxic") -> ToxicityModel:
    """Fit both models and the border on every labelled document for which ``learn_from`` holds.

    Documents labelled more than once count as toxic if one label says so; null
    labels and ids are left out. Only notable expressions leave the table of counts.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(toxic_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(toxic_column).cast("int")).alias("toxic"))
    texts = documents.where(learn_from if learn_from is not None else F.lit(True))
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Labels grow with the documents, so both are shuffled by id, whatever the size.
    labelled = texts.join(known.hint("merge"), "id").select("text", "toxic")
    found = notable_expressions(count_expressions(labelled, "text", "toxic")).toArrow().sort_by("expression")
    ratios = np.stack([found.column(name).to_numpy() for name in ("ratio", "ratio_0", "ratio_1")])
    notable = documents.sparkSession.sparkContext.broadcast((found.column("expression").to_numpy(), ratios))
    rated = rate(labelled, notable, toxic_column="toxic").select("toxic", F.round("rating", 2).alias("rating"))
    bins = rated.groupBy("rating").agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).collect()
    return ToxicityModel(notable, find_border([tuple(b) for b in bins]))


def score(df: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``df`` with a score from 0 to 1 for each text; documents at or above ``BORDER_SCORE`` are toxic."""
    shift = math.log(BORDER_SCORE / (1 - BORDER_SCORE))
    rated = rate(df, model.notable, text_column, score_column)
    return rated.withColumn(score_column, 1 / (1 + F.exp(-(STEEPNESS * (F.col(score_column) - model.border) + shift))))
