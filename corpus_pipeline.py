"""From raw documents to token ids for training: each stage works on what the one before it kept.

``STAGES`` names the stages in order. Each is a function of (spark, documents, data
folder); all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, decontamination, line_dedup, simhash, toxicity
from cohortlens.llm.common import stored
from cohortlens.llm.queries import held_out, tokenizer
from cohortlens.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the border, learned from the labelled ones."""
    model = toxicity.fit(docs, load(spark, sf_dir, "labels"), learn_from=~held_out())
    score = "toxicity" + "_" * max(map(len, docs.columns))  # a name that no column has
    return toxicity.score(docs, model, score_column=score).where(F.col(score) < toxicity.BORDER_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that another document keeps; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs, counts=False)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates, and documents without an id."""
    others = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no test item of the benchmark."""
    leaks = stored(decontamination.find_leaks(docs, load(spark, sf_dir, "benchmark")), "leaks")
    return decontamination.drop_leaked(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, as little-endian unsigned 32-bit integers, and their number."""
    coded = bpe.encode(docs.select("doc_id", "text"), tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", bpe.token_count().alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each result written and read again for the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
