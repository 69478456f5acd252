"""The corpus operators applied to the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import alignment, bpe, decontamination, html_text, language, line_dedup, sharding, simhash, token_files, toxicity, whitening
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import load

SHARDS = 24


def tokenizer(name: str) -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the run of all ids, and their checksum, read back from the written token files."""
    files = token_files.write(load(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(files).withColumnRenamed("id", "doc_id")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text that they decode to."""
    path = tokenizer("word_bpe_49k.json")
    coded = bpe.encode(load(spark, root, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(coded, path).select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def held_out() -> Column:
    """A third of the documents, by a checksum of their id, that toxicity is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, load(spark, root, "labels"), learn_from=~held_out())
    return toxicity.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.BORDER_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of ``SHARDS`` near-equal ones, its place there, and size and checksum of its text.
    ``rebalanced_shard`` is its shard by the map's second version, edited for one more shard."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = load(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.slot_of("doc_id", "text").alias("virtual_slot"))
    sizes = sharding.slot_sizes(records)
    folder, shards = new_run_dir(spark, "slot-map"), sharding.assign(sizes, SHARDS)
    slot_map = sharding.store_map(spark, folder, 1, shards, sizes)
    edited = sharding.store_map(spark, folder, 2, sharding.rebalance(shards, sizes, SHARDS + 1), sizes)
    edited = edited.select(F.col("slot").alias("virtual_slot"), F.col("shard").alias("rebalanced_shard"))
    return sharding.place(records, slot_map, ["doc_id", "text_crc32"]).join(F.broadcast(edited), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "rebalanced_shard")


def repeated_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses to documents of larger id, and a digest of the text it keeps."""
    kept = line_dedup.drop_repeated_lines(load(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every test item of ``benchmark`` found in a document."""
    return decontamination.find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among the near-duplicates it is linked with."""
    found = simhash.near_duplicates(load(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_text.extract(load(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four leading components, whitened. ``deviation`` is null where it takes more than 64 bits;
    ``exact_deviation`` holds it there too."""
    rows = load(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(rows)
    return whitening.whiten(rows, model).select(
        "vec_id", "component", F.lit(model.n if model else None).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
        F.col("deviation").alias("exact_deviation"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by a checksum of their id."""
    documents = load(spark, root, "documents").select("doc_id", "text", "lang")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = language.predict(documents, language.fit(documents, learn_from=~apart))
    return predicted.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary overlap in every document."""
    return alignment.align(load(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
