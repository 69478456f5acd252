"""Token ids in Arrow files: equal-length sequences that readers map into memory.

The documents of a corpus, in ascending id order, form one long run of token
ids. It is cut into sequences of ``length`` ids and written as Arrow IPC files
whose record batches hold fixed-size lists, so that the n-th sequence and its
mask are views into the mapped file: no parsing and no copy.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.bpe import byte_characters
from cohortlens.llm.common import bounded, stored
from cohortlens.session import new_run_dir

#: Characters with the Unicode property White_Space, for use inside a character class.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Byte-level vocabularies never join a character to white space after it, so a text can be encoded piece by piece.
PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
KNOWN_PIECES = 400_000
SEQUENCES_PER_BATCH = 256


class PieceEncoder(dict):
    """Encodes texts with a byte-level tokenizer of the tokenizers library; a dictionary from each piece to its ids.

    A piece is encoded when it is first looked up. Once ``KNOWN_PIECES`` are
    known they are set aside, and those still in use come back one by one. Texts
    that name an added token (such as an end-of-text mark) are encoded whole,
    since white space before it is split in another way.
    """

    def __init__(self, tokenizer: str, dtype: np.dtype):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer, self.dtype = Tokenizer.from_str(tokenizer), dtype
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize, self.characters = self.tokenizer.model.tokenize, dict(enumerate(byte_characters()))
        self.aside: dict[str, bytes] = {}

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.aside.get(piece)
        if ids is None:
            word = piece.rstrip(punctuation)
            if len(word) < len(piece) and word[-1:].isalpha():  # punctuation after a letter has tokens of its own
                ids = self[word] + self[piece[len(word) :]]
            elif piece[piece[0] == " " :].isalpha():  # a word is never split further: it goes to the model at once
                ids = array(self.dtype.char, [t.id for t in self.tokenize(piece.encode().decode("latin-1").translate(self.characters))]).tobytes()
            else:
                ids = self._encoded(piece)
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as the bytes of an array of ``dtype``."""
        for text in texts:
            if len(self) > KNOWN_PIECES:
                self.aside = dict(self)
                self.clear()
            if any(token in text for token in self.added):
                yield self._encoded(text)
            else:
                yield b"".join([self[piece] for piece in PIECE.findall(text)])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, dtype: np.dtype) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that they share what it has learned."""
    return PieceEncoder(tokenizer, dtype)


def schema(length: int, dtype: np.dtype, id_type: pa.DataType) -> pa.Schema:
    """ids: token ids; mask: false on padding; ends: true on each document's last token;
    documents: the ids of the documents that end in the sequence."""
    return pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("ends", pa.list_(pa.bool_(), length)),
        ("documents", pa.list_(id_type)),
    ])


class TokenFile:
    """One file of sequences. ``file[n]`` gives the ids and the mask of its n-th sequence."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        first = self.reader.get_batch(0)
        last = self.reader.get_batch(self.reader.num_record_batches - 1)
        self.per_batch = first.num_rows
        self.rows = (self.reader.num_record_batches - 1) * self.per_batch + last.num_rows

    def __len__(self) -> int:
        return self.rows

    def __getitem__(self, n: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= n < self.rows:
            raise IndexError(n)
        batch, row = divmod(n, self.per_batch)
        columns = self.reader.get_batch(batch)
        return columns.column("ids")[row].values.to_numpy(), columns.column("mask")[row].values

    def documents(self) -> Iterator[tuple[object, int, int, int]]:
        """Id, start within the file, number of tokens and CRC-32 of the ids as little-endian
        unsigned 32-bit integers, for each document. Holds one record batch at a time."""
        at = began = crc = 0
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = memoryview(batch.column("ids").flatten().to_numpy().astype("<u4")).cast("B")
            ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
            used = batch.column("mask").flatten().true_count
            done = 0
            for end, name in zip(ends.tolist(), batch.column("documents").flatten().to_pylist(), strict=True):
                yield name, began, at + end - began, zlib.crc32(ids[4 * done : 4 * end], crc)
                began, done, crc = at + end, end, 0
            crc = zlib.crc32(ids[4 * done : 4 * used], crc)
            at += used


class _Writer:
    """Cuts the run of ids of one partition into sequences and writes full record batches."""

    def __init__(self, path: str, length: int, dtype: np.dtype, id_type: pa.DataType):
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        self.length, self.dtype, self.schema = length, dtype, schema(length, dtype, id_type)
        self.sink = system.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.ids, self.held, self.ends, self.names, self.total = [], 0, [], [], 0

    def add(self, name: object, ids: bytes) -> None:
        self.ids.append(ids)
        self.held += len(ids) // self.dtype.itemsize
        self.ends.append(self.held)
        self.names.append(name)
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._flush()

    def _flush(self, last: bool = False) -> None:
        ids, size = np.frombuffer(b"".join(self.ids), self.dtype), self.length * SEQUENCES_PER_BATCH
        at = 0
        while len(ids) - at >= size or last and at < len(ids):
            part = ids[at : at + size]
            rows = -(-len(part) // self.length)
            n = sum(e <= at + len(part) for e in self.ends)
            ends = np.array(self.ends[:n], np.int64) - at - 1
            full, marks = np.zeros(rows * self.length, self.dtype), np.zeros(rows * self.length, bool)
            full[: len(part)], marks[ends] = part, True
            cuts = np.searchsorted(ends, np.arange(rows + 1) * self.length)
            lists = [full, np.arange(rows * self.length) < len(part), marks]
            self.writer.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in lists]
                + [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(self.names[:n], self.schema.field("documents").type.value_type))],
                schema=self.schema))
            del self.ends[:n], self.names[:n]
            at += len(part)
        self.total += at
        self.ids, self.held = [ids[at:].tobytes()], len(ids) - at
        self.ends = [e - at for e in self.ends]

    def close(self) -> int:
        self._flush(last=True)
        self.writer.close()
        self.sink.close()
        return self.total


def write(df: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
          length: int = 2048) -> DataFrame:
    """Encode every text, append ``end_id`` to each and write the ids in ascending id order.

    Returns one row per file, in the order of the documents: ``part``, ``path``,
    ``n_documents``, ``n_tokens`` and ``start`` (tokens in the files before it).
    A task that is repeated writes a file of its own name; only files listed here
    belong to the result. A null text counts as empty, rows with a null id come
    first, rows of equal id stay separate documents, and an empty table gives no file.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    largest = max(end_id, Tokenizer.from_str(tokenizer.value).get_vocab_size() - 1)
    dtype = np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)
    end = np.array([end_id], dtype).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n = None, None, 0
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        for batch in bounded(batches):
            encoder = encoder or shared_encoder(tokenizer.value, dtype)
            writer = writer or _Writer(path, length, dtype, batch.schema.field(0).type)
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                writer.add(name, ids + end)
                n += 1
        if writer:
            total = writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                                              "n_documents": [n], "n_tokens": [total]})

    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        encode, "part int, path string, n_documents long, n_tokens long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-file-list").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per document of the files that :func:`write` lists, read from the files themselves:
    ``id``, ``start``, ``n_tokens`` and ``ids_crc32``. Each file is read by one task, batch by batch."""
    out = pa.schema([("id", pa.int64() if id_type == "bigint" else pa.string()), ("start", pa.int64()),
                     ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                rows = [(name, start + at, n, crc) for name, at, n, crc in TokenFile(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), out, strict=True)], schema=out)

    return files.select("part", "path", "start").repartitionByRange(max(1, files.count()), "part").mapInArrow(
        read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
