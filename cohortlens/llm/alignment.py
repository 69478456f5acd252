"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes of a text, so tokens can be matched by
where they start: an as-of merge finds for each token the one of the other side
that covers its start. Both directions together give all overlapping tokens, and
where tokens of both sides end at the same byte, a group ends. How many
documents link two token ids is counted over the whole corpus.

Texts are encoded once; each document's links are stored as distinct pairs.
Documents processed one after the other form a chunk, and pairs are counted,
joined and returned by chunk, which takes a small part of the rows that single
documents would.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.bpe import byte_characters
from cohortlens.llm.common import bounded, stored

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A longer run of white space is more than the fast splitter can take.
LONG_SPACE = re.compile(r"\s{5000}")
#: No token of either side crosses from a word into the space after it, so long texts are cut there.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Characters encoded at once, and bytes of text in a chunk.
SEGMENT, CHUNK = 1 << 20, 8 << 20


class ByteLevel:
    """A byte-level vocabulary of the tokenizers library, with the strings of special tokens as plain text."""

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        value = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(value[c] for c in token): k for token, k in model["vocab"].items() if all(c in value for c in token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        self.tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, k in ranks.items():
            self.tokens[k] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={t: k for t, k in ranks.items() if k <= merged[-1]}, special_tokens={})
        self.content = content

    def encode(self, text: str) -> list[int]:
        text = " " + text
        if len(text) < 5000 or not LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        slow = Tokenizer.from_str(self.content)
        slow.encode_special_tokens = True
        return slow.encode_batch_fast([text], add_special_tokens=False)[0].ids


class Pieces:
    """A sentencepiece vocabulary, which puts a space before a text by itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Side(NamedTuple):
    """A tokenizer's function, and for each id its bytes, their number and its decimal text before each of two separators."""

    encode: object
    tokens: list[bytes]
    widths: np.ndarray
    written: np.ndarray


@lru_cache(maxsize=1)
def _sides(byte_level: str, pieces: bytes) -> tuple[Side, Side]:
    """Both tokenizers, once for all tasks of a worker process. Within a group tokens are parted by commas."""
    def side(coder: ByteLevel | Pieces, last: str) -> Side:
        written = np.array([f"{k}{mark}" for mark in (",", last) for k in range(len(coder.tokens))], object)
        return Side(coder.encode, coder.tokens, np.array([len(t) for t in coder.tokens]), written)

    return side(ByteLevel(byte_level), "|"), side(Pieces(pieces), ";")


def _segments(text: str) -> Iterator[str]:
    """``text`` in parts that can be encoded on their own; the space between two parts is the one that every part gets in front."""
    at = 0
    while len(text) - at > SEGMENT and (cut := BETWEEN_WORDS.search(text, at + SEGMENT)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


class _Block(NamedTuple):
    """Results for a run of texts: per text the numbers of tokens, groups and links and its groups written out; and
    for each text its distinct linked pairs (``a * ids of b + b``) with how often each occurs."""

    numbers: np.ndarray
    groups: list[str]
    owner: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _aligned(a: list[list[int]], b: list[list[int]], first: Side, second: Side) -> _Block:
    """Aligns the tokens of texts that both sides cover byte by byte."""
    def table(ids: list[list[int]], side: Side) -> pd.DataFrame:
        flat = np.array([k for text in ids for k in text], np.int64)
        ends = np.cumsum(side.widths[flat])
        return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(text) for text in ids]), "start": ends - side.widths[flat], "end": ends, "id": flat})

    x, y = table(a, first), table(b, second)
    covering_b = pd.merge_asof(x[["doc", "start", "id"]], y[["doc", "start", "id"]], on="start", by="doc", suffixes=("", "_other"))
    covering_a = pd.merge_asof(y[["doc", "start", "id"]], x[["doc", "start", "id"]].assign(other_start=x["start"]), on="start", by="doc", suffixes=("", "_other"))
    new = (covering_a["start"] != covering_a["other_start"]).to_numpy()  # tokens that start together were found from the first side
    base = len(second.tokens)
    links = np.concatenate([covering_b["id"].to_numpy() * base + covering_b["id_other"].to_numpy(),
                            (covering_a["id_other"].to_numpy() * base + covering_a["id"].to_numpy())[new]])
    owner = np.concatenate([x["doc"].to_numpy(), y["doc"].to_numpy()[new]])
    top = len(first.tokens) * base
    pairs, times = np.unique(owner * top + links, return_counts=True)

    ends = np.intersect1d(x["end"].to_numpy(), y["end"].to_numpy(), assume_unique=True)
    group = [np.searchsorted(ends, t["end"].to_numpy()) for t in (x, y)]
    text = []
    for table_, g, side in zip((x, y), group, (first, second), strict=True):
        last = np.r_[g[1:] != g[:-1], True][: len(g)]
        text.append(side.written[table_["id"].to_numpy() + last * len(side.tokens)])
    order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
    written = np.concatenate(text)[order].tolist()
    n = len(a)
    sizes = [np.bincount(t["doc"], minlength=n) for t in (x, y)]
    stops = np.cumsum(sizes[0] + sizes[1]).tolist()
    groups = np.bincount(x["doc"].to_numpy()[np.searchsorted(x["end"].to_numpy(), ends)], minlength=n)
    return _Block(np.array([*sizes, groups, np.bincount(owner, minlength=n)]).T,
                  ["".join(written[i:j])[:-1] for i, j in zip([0, *stops], stops, strict=False)], pairs // top, pairs % top, times)


def _blocks(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Parts of texts with the number of their text, together up to about ``SEGMENT`` characters."""
    block, size = [], 0
    for k, text in enumerate(texts):
        for part in _segments(text or ""):
            if block and size + len(part) > SEGMENT:
                yield block
                block, size = [], 0
            block.append((k, part))
            size += len(part)
    yield block


NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def _encoded(texts: list[str | None], first: Side, second: Side) -> dict[str, list]:
    """Numbers, digest of the groups and linked pairs of each text. All are zero and empty for a text without tokens."""
    numbers, whole = np.zeros((len(texts), 4), np.int64), np.array([bool(t) for t in texts], bool)
    digests: list = [None] * len(texts)
    pairs: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in texts]
    for block in _blocks(texts):
        used = []
        for k, part in block:
            if whole[k]:
                a, b, expected = first.encode(part), second.encode(part), (" " + part).encode()
                whole[k] = all(b"".join([side.tokens[i] for i in ids]) == expected for side, ids in ((first, a), (second, b)))
                if whole[k]:
                    used.append((k, a, b))
        if not used:
            continue
        owners = [k for k, _, _ in used]
        found = _aligned([a for _, a, _ in used], [b for _, _, b in used], first, second)
        np.add.at(numbers, owners, found.numbers)
        cuts = np.searchsorted(found.owner, np.arange(len(used) + 1)).tolist()
        for k, text, i, j in zip(owners, found.groups, cuts, cuts[1:], strict=False):
            if digests[k] is None:
                digests[k] = sha256(text.encode())
            else:
                digests[k].update(b";" + text.encode())
            pairs[k].append((found.pairs[i:j], found.times[i:j]))
    out: dict[str, list] = {"groups_sha256": [], "pairs": [], "times": []}
    for k, parts in enumerate(pairs):
        codes, times = (np.concatenate(c) for c in zip(*parts, strict=True)) if parts and whole[k] else (np.zeros(0, int), np.zeros(0, int))
        if len(parts) > 1 and whole[k]:
            codes, place = np.unique(codes, return_inverse=True)
            times = np.bincount(place, weights=times).astype(np.int64)
        out["groups_sha256"].append(digests[k].hexdigest() if whole[k] else "")
        out["pairs"].append(codes.astype("<u4").tobytes())
        out["times"].append(times.astype("<u4").tobytes())
    return {**dict(zip(NUMBERS, np.where(whole[:, None], numbers, 0).T, strict=True)), **out}


def align(df: DataFrame, byte_level_path: str, pieces_path: str, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per text: ``n_a`` and ``n_b`` tokens of a byte-level vocabulary (of a space and the text) and of a sentencepiece one,
    ``n_groups``, ``n_links`` (overlapping tokens), ``n_best`` (links to the second id that most documents link with the first),
    ``count_sum`` (documents that hold a link's pair, over all links) and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer doesn't give back byte by
    byte, has no tokens: its numbers are 0 and its digest is ''. Repeated rows
    count as documents of their own.
    """
    spark = df.sparkSession
    with open(byte_level_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        contents = spark.sparkContext.broadcast((f.read(), g.read()))
    first, second = _sides(*contents.value)
    base = len(second.tokens)
    if len(first.tokens) * base >= 1 << 32:
        raise ValueError("pairs of token ids must fit in 32 bits")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, chunk, size = _sides(*contents.value), TaskContext.get().partitionId() << 32, 0
        for batch in bounded(batches):
            if size + batch.nbytes > CHUNK:
                chunk, size = chunk + 1, 0
            size += batch.nbytes
            found = _encoded(batch.column(1).to_pylist(), *sides)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([chunk] * batch.num_rows, pa.int64()), *map(pa.array, found.values())],
                                             names=["id", "chunk", *found])

    id_type = df.schema[id_column].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in NUMBERS)
    texts = stored(df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        encode, f"id {id_type}, chunk long, {numbers}, groups_sha256 string, pairs binary, times binary"), "token-links")

    def in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct pairs of each chunk and how many of its documents hold each."""
        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.frombuffer(b"".join(held), "<u4"), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), now)), pa.array(pairs.astype(np.int64)), pa.array(n)], names=["chunk", "pair", "n"])

        now, held, size = None, [], 0
        for batch in bounded(batches):
            for chunk, pairs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (chunk != now or size > 8 * CHUNK):
                    yield counted()
                    held, size = [], 0
                now, size = chunk, size + len(pairs)
                held.append(pairs)
        if held:
            yield counted()

    by_chunk = stored(texts.select("chunk", "pairs").mapInArrow(in_chunks, "chunk long, pair long, n long"), "token-pairs")
    counts = by_chunk.groupBy("pair").agg(F.sum("n").alias("documents")).withColumn("a", F.floor(F.col("pair") / base))
    counts = stored(counts, "token-pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))  # one row for each id of the first vocabulary
    counts = counts.join(F.broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    wanted = by_chunk.select("chunk", "pair").distinct().join(counts, "pair")

    def look_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        pair, documents, best = (known.column(c).to_numpy() for c in ("pair", "documents", "best"))
        order = np.argsort(pair)
        pair, documents, best = pair[order].astype("<u4"), documents[order], best[order].astype(np.int64)
        sums = []
        for held, times in zip(texts.column("pairs").to_pylist(), texts.column("times").to_pylist(), strict=True):
            at, times = np.searchsorted(pair, np.frombuffer(held, "<u4")), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(times @ best[at]), int(times @ documents[at])) if len(at) else (0, 0))
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        return texts.select(["id", *NUMBERS]).append_column("n_best", pa.array(n_best, pa.int64())).append_column(
            "count_sum", pa.array(count_sum, pa.int64())).append_column("groups_sha256", texts.column("groups_sha256"))

    out = texts.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
        look_up, f"id {id_type}, {numbers}, n_best long, count_sum long, groups_sha256 string")
    return out.withColumnRenamed("id", id_column)
