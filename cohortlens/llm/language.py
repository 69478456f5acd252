"""Language of texts: the family first, then the language within it.

Texts become counts of character n-grams of words. A probabilistic model
picks the language family, where languages differ a lot; closely related
languages within it are told apart by linear support vector machines, one for
each two of them, whose votes decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import bounded, stored

UNKNOWN = "und"
#: ISO 639-1 codes by language family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms su tl",
}
#: Texts of each language that the models learn from, about.
LEARNED_TEXTS = 600
WIDTH, LONGEST = 1 << 12, 4
#: Texts counted at once, and characters of a text.
TEXTS, CHARACTERS = 128, 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(texts: list[str]) -> np.ndarray:
    """One row for each text: how often each of ``WIDTH`` groups of n-grams occurs in its words, in lower case.

    N-grams have up to ``LONGEST`` characters; a border of a word counts as one.
    """
    parts, owner = [], []
    for k, text in enumerate(texts):
        for at in range(0, len(text), CHARACTERS):
            parts.append(np.frombuffer(text[at : at + CHARACTERS].lower().encode("utf-32-le", "surrogatepass"), "<u4"))
            owner.append(k)
    total = np.zeros(len(texts) * WIDTH, np.int64)
    step = 0
    while step < len(parts):
        last, size = step, 0
        while last < len(parts) and (size == 0 or size + len(parts[last]) <= CHARACTERS):
            size += len(parts[last]) + 1
            last += 1
        points = np.concatenate([x for p in parts[step:last] for x in (np.zeros(1, "<u4"), p)] + [np.zeros(1, "<u4")])
        text = np.repeat(owner[step:last] + owner[last - 1 : last], [len(p) + 1 for p in parts[step:last]] + [1]) * WIDTH
        points = np.where(_letters()[points], points, 0)
        used = np.r_[True, (points[1:] != 0) | (points[:-1] != 0)]
        points, text = points[used].astype(np.uint64), text[used]
        gram, inside = points, np.ones(len(points), bool)
        for n in range(1, LONGEST + 1):
            if n > 1:  # a border stands only at the ends of an n-gram
                inside = inside[:-1] & (points[n - 2 : -1] != 0) if n > 2 else inside[:-1]
                gram = gram[:-1] * np.uint64(0x100000001B3) + points[n - 1 :] + np.uint64(n)
            kept = inside if n > 1 else points != 0
            group = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - WIDTH.bit_length() + 1)
            total += np.bincount(text[: len(gram)][kept] + group[kept].astype(np.int64), minlength=len(total))
        step = last
    return total.reshape(len(texts), WIDTH)


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Roots of the shares, as rows of length 1, and a constant."""
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.c_[shares, np.ones(len(counts))].astype(np.float32)


def separating(x: np.ndarray, first: np.ndarray, cost: float = 10.0, turns: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, positive for the rows marked ``first``;
    coordinate descent on its dual."""
    y, a, w = np.where(first, 1.0, -1.0), np.zeros(len(x)), np.zeros(x.shape[1])
    diagonal = (x * x).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(turns):
        for i in order.permutation(len(x)):
            new = max(a[i] - (y[i] * (x[i] @ w) - 1 + a[i] * 0.5 / cost) / diagonal[i], 0.0)
            w += (new - a[i]) * y[i] * x[i]
            a[i] = new
    return w


class LanguageModel(NamedTuple):
    """``languages`` in order with the ``family`` number of each; log shares of n-grams in each family; and for each
    two languages of a family the weights that part them."""

    languages: list[str]
    family: np.ndarray
    log_shares: np.ndarray
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language and a score from 0 to 1 for each row of counts."""
        fit = counts @ self.log_shares
        share = np.exp(fit - fit.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        family = share.argmax(axis=1)
        wins, sure = np.zeros((2, len(counts), len(self.languages)))
        if self.pairs:
            for (a, b), first in zip(self.pairs, (1 / (1 + np.exp(-3 * (_scaled(counts) @ self.weights)))).T, strict=True):
                wins[:, a] += first > 0.5
                wins[:, b] += first <= 0.5
                sure[:, a] += first
                sure[:, b] += 1 - first
        # how sure the votes are decides between languages with as many
        order = np.where(self.family == family[:, None], wins + sure / (len(self.languages) + 1), -1)
        best, rows = order.argmax(axis=1), np.arange(len(counts))
        rivals = np.bincount(self.family)[family] - 1
        return best, share[rows, family] * np.where(rivals > 0, sure[rows, best] / np.maximum(rivals, 1), 1)


def _family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def fit(df: DataFrame, learn_from: Column, text_column: str = "text", lang_column: str = "lang",
        texts: int = LEARNED_TEXTS) -> LanguageModel | None:
    """Learns from the rows where ``learn_from`` holds that have a language and text; None if there are none.

    About ``texts`` different texts of each language are used, chosen by a
    checksum of the text. Each two languages of a family are parted in a task of
    their own, so what one task holds doesn't grow with the corpus.
    """
    rows = df.where(learn_from & F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).distinct()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                counts = ngram_counts(part.column(1).to_pylist()).astype("<u4")
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([c.tobytes() for c in counts], pa.binary())], names=["lang", "counts"])

    counted = stored(chosen.mapInArrow(count, "lang string, counts binary"), "language-samples")
    families = sorted({_family_of(name) for name in languages})
    family = np.array([families.index(_family_of(name)) for name in languages])
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]

    def matrix(column: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(column), "<u4").reshape(len(column), -1).astype(np.float64)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"][:1], "total": [matrix(rows["counts"]).sum(axis=0).tobytes()]})

    def part(rows: pd.DataFrame) -> pd.DataFrame:
        k = int(rows["pair"].iloc[0])
        rows = rows.sort_values(["lang", "counts"])
        weights = separating(_scaled(matrix(rows["counts"])), (rows["lang"] == languages[pairs[k][0]]).to_numpy())
        return pd.DataFrame({"pair": [k], "weights": [weights.tobytes()]})

    totals = {r["lang"]: np.frombuffer(r["total"]) for r in counted.groupBy("lang").applyInPandas(total, "lang string, total binary").collect()}
    grams = np.array([sum((totals[name] for name, f in zip(languages, family, strict=True) if f == k and name in totals), np.zeros(WIDTH))
                      for k in range(len(families))]).T + 0.5
    log_shares = np.log(grams / grams.sum(axis=0))
    weights = np.zeros((WIDTH + 1, 0))
    if pairs:
        of = F.create_map(*[x for k, name in enumerate(languages) for x in (
            F.lit(name), F.array(*[F.lit(p) for p, pair in enumerate(pairs) if k in pair]).cast("array<int>"))])
        fitted = counted.select("lang", "counts", F.explode(of[F.col("lang")]).alias("pair")).groupBy("pair").applyInPandas(part, "pair int, weights binary")
        found = {r["pair"]: np.frombuffer(r["weights"]) for r in fitted.collect()}
        weights = np.array([found.get(k, np.zeros(WIDTH + 1)) for k in range(len(pairs))]).T
    return LanguageModel(languages, family, log_shares, pairs, weights)


def predict(df: DataFrame, model: LanguageModel | None, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every row.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if nothing could be learned. The whole text counts.
    """
    model = df.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for at in range(0, batch.num_rows, TEXTS):
                part, known = batch.slice(at, TEXTS), model.value
                counts = ngram_counts([t or "" for t in part.column(1).to_pylist()])
                empty = counts.sum(axis=1) == 0
                best, score = known.predict(counts) if known else (np.zeros(len(counts), int), np.zeros(len(counts)))
                names = [UNKNOWN if e or not known else known.languages[b] for e, b in zip(empty.tolist(), best.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.where(empty, 0.0, np.clip(score, 0, 1)))],
                                                 names=[id_column, "lang_pred", "score"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(F.col(id_column), F.col(text_column).alias("_text")).mapInArrow(judge, f"`{id_column}` {kind}, lang_pred string, score double")
