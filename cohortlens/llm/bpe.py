"""Byte-pair encoding by a segment tree over the ranks of adjacent pairs.

The leaves of the tree hold the merge rank of each adjacent pair of a word and
every inner node the smaller of its two children, so the root names the lowest
rank and, among equals, the leftmost pair. A merge changes three leaves at
most, each updated in logarithmic time; the word is done when the root holds no
mergeable pair. Trees of many short words are updated together as arrays.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import bounded

#: How word_bpe vocabularies split a normalised text; what is left between the matches is dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Control characters that Python's str.split() takes for white space and Unicode doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")
NONE = np.iinfo(np.int64).max
#: Words of more bytes get a tree of their own.
SHORT = 64
KNOWN_CHUNKS = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: bytes that print
    as themselves keep their character, the others follow from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class WordBPE:
    """Encoder and decoder for a BPE vocabulary with word ends, from the text of its tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        self.tokens = [""] * self.size
        for token, n in [*vocab.items(), *self.added.items()]:
            self.tokens[n] = token
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.final = np.array([vocab[c + self.suffix] for c in characters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = np.append(pairs[order], NONE), order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.known: dict[str, bytes] = {}

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of adjacent pairs in one number; NONE where no merge exists."""
        pair = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        found = np.searchsorted(self.pairs, pair)
        hit = self.pairs[found] == pair
        return np.where(hit, self.ranks[np.where(hit, found, 0)] * width + at, NONE)

    def merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Encode words of at most ``width`` bytes (a power of two), all trees side by side."""
        n, sizes = len(words), np.array([len(w) for w in words])
        padded = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(n, width)
        places, span, leaves = np.arange(width), width + 2, 2 * width
        # One place more on each side, so that the neighbours of the first and last symbol exist.
        symbols = np.full((n, span), -1, np.int64)
        symbols[:, 1:-1] = np.where(places < sizes[:, None], self.inner[padded], -1)
        symbols[np.arange(n), sizes] = self.final[padded[np.arange(n), sizes - 1]]
        tree = np.full((n, leaves), NONE, np.int64)
        tree[:, width:] = self._keys(symbols[:, 1:-1], symbols[:, 2:], places, width)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        after = np.tile(np.minimum(np.arange(span) + 1, span - 1), n)
        before = np.tile(np.maximum(np.arange(span) - 1, 0), n)
        symbol, value = symbols.reshape(-1), tree.reshape(-1)
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            row, root = live * span, live * leaves
            rank, at = np.divmod(value[root + 1], width)
            at += 1
            gone, left = after[row + at], before[row + at]
            right = after[row + gone]
            made = self.merged[rank]
            symbol[row + at], symbol[row + gone] = made, -1
            after[row + at], before[row + right] = right, at
            key = self._keys(made, symbol[row + right], at - 1, width)
            left_key = self._keys(symbol[row + left], made, left - 1, width)
            first = left == 0
            node = np.concatenate([gone, at, np.where(first, at, left)]) - 1 + width
            root = np.concatenate([root, root, root])
            value[root + node] = np.concatenate([np.full(len(live), NONE), key, np.where(first, key, left_key)])
            for _ in range(width.bit_length() - 1):
                value[root + (node >> 1)] = np.minimum(value[root + node], value[root + (node ^ 1)])
                node >>= 1
            live = live[tree[live, 1] < NONE]
        ids, ends = symbols[symbols >= 0].astype("<u4").tobytes(), 4 * np.cumsum((symbols >= 0).sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def merge_long(self, word: bytes) -> np.ndarray:
        """Encode one word of any length with a tree of its own."""
        symbols = self.inner[np.frombuffer(word, np.uint8)].tolist()
        symbols[-1] = int(self.final[word[-1]])
        n = len(symbols)
        width = 1 << (n - 1).bit_length()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def key(i: int) -> int:
            j = after[i]
            rank = self.rank_of.get(symbols[i] * self.size + symbols[j]) if j < n else None
            return NONE if rank is None else rank * width + i

        tree = [NONE] * width + [key(i) for i in range(n)] + [NONE] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, value: int) -> None:
            node = i + width
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while (root := tree[1]) < NONE:
            rank, i = divmod(root, width)
            gone = after[i]
            symbols[i], symbols[gone], after[i] = int(self.merged[rank]), -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone, NONE)
            put(i, key(i))
            if before[i] >= 0:
                put(before[i], key(before[i]))
        return np.array([s for s in symbols if s >= 0], np.int64)

    def _words(self, chunk: str) -> list[bytes | int]:
        """The words of a text without white space as bytes, and the ids of added tokens it names."""
        out: list[bytes | int] = []
        at = 0
        for found in [*self.special.finditer(chunk), None]:
            # Lower case is taken character by character: a capital sigma at the end of a word becomes the plain one.
            part = unicodedata.normalize("NFC", chunk[at : found.start() if found else None]).replace("Σ", "σ").lower()
            out += [w.encode() for w in WORD.findall(part)]
            if found:
                out.append(self.added[found[0]])
                at = found.end()
        return out

    def learn(self, chunks: list[str]) -> None:
        """Encode distinct chunks, each distinct word among them once."""
        words = [self._words(c) for c in chunks]
        by_width: dict[int, list[bytes]] = {}
        coded: dict[bytes | int, bytes] = {}
        for word in {w for ws in words for w in ws}:
            if isinstance(word, int):
                coded[word] = np.array([word], "<u4").tobytes()
            elif len(word) > SHORT:
                coded[word] = self.merge_long(word).astype("<u4").tobytes()
            else:
                by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, group in by_width.items():
            for at in range(0, len(group), 4096):
                part = group[at : at + 4096]
                coded.update(zip(part, self.merge_short(part, width), strict=True))
        self.known.update((c, b"".join([coded[w] for w in ws])) for c, ws in zip(chunks, words, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [regex.split(r"\s+", t) if SEPARATORS.search(t) else t.split() for t in texts]
        used = {c for chunks in split for c in chunks}
        if len(self.known) > KNOWN_CHUNKS:  # go on with those in use
            self.known = {c: self.known[c] for c in used if c in self.known}
        if new := [*used.difference(self.known)]:
            self.learn(new)
        known = self.known
        return [b"".join([known[c] for c in chunks]) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces, as for a vocabulary without a decoder of its own."""
        tokens = self.tokens
        return " ".join([tokens[n] for n in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def shared_coder(tokenizer: str) -> WordBPE:
    """One coder for all tasks of a worker process, so that they share what it has learned."""
    return WordBPE(tokenizer)


def _mapped(df: DataFrame, tokenizer_path: str, column: str, new: str, kind: T.DataType, work) -> DataFrame:
    if new in df.columns:
        raise ValueError(f"the table already has a column {new}")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = df.sparkSession.sparkContext.broadcast(f.read())
    place = df.columns.index(column)
    arrow = pa.binary() if isinstance(kind, T.BinaryType) else pa.string()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in bounded(batches):
            coder = coder or shared_coder(tokenizer.value)
            made = pa.array(work(coder, batch.column(place).to_pylist()), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, new])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(new, kind)]))


def encode(df: DataFrame, tokenizer_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text, as little-endian unsigned 32-bit integers in a
    binary column. A null or empty text has no ids; all other columns pass unchanged."""
    return _mapped(df, tokenizer_path, text_column, ids_column, T.BinaryType(), lambda c, x: c.encode([t or "" for t in x]))


def decode(df: DataFrame, tokenizer_path: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """``df`` with the text that the ids of :func:`encode` stand for. Null or no ids give an empty text."""
    return _mapped(df, tokenizer_path, ids_column, text_column, T.StringType(), lambda c, x: [c.decode(i or b"") for i in x])


def token_count(ids_column: str = "token_ids"):
    """The number of ids in a column of :func:`encode`."""
    return (F.octet_length(ids_column) / 4).cast("long")
