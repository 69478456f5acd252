"""Token alignment against a walk over both token lists, token by token."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import alignment
from cohortlens.llm.bpe import byte_characters
from cohortlens.sources.tables import load
from tests.conftest import data_dir

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Texts made up for the test.
ODD = ["", None, "▁ a", " " * 9000 + "x <|endoftext|> <s> </s>", "日本 \U0001d4b3\x00 é", "é ﬁ ½  x　y\r\n", "ab cd " * 1000, "one", "one", "\n", "   "]


def plain(texts: list[str | None]) -> list[tuple]:
    """The expected rows, in the order of the texts."""
    first, second = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_characters())}
    found = []
    for text in texts:
        coded = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(k, bytes(value[c] for c in t)) for k, t in zip(coded.ids, coded.tokens, strict=True)]
        b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode())
             for k in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            found.append(None)
            continue
        links, groups, now, ends = [], [], ([], []), [0, 0]
        sides = [iter(a), iter(b)]
        while True:
            for k in (0, 1) if ends[0] == ends[1] else (int(ends[1] < ends[0]),):
                token = next(sides[k], None)
                if token is None:
                    break
                now[k].append(token[0])
                ends[k] += len(token[1])
            if token is None:
                break
            links.append((now[0][-1], now[1][-1]))
            if ends[0] == ends[1]:
                groups.append("|".join(",".join(map(str, ids)) for ids in now))
                now = ([], [])
                last = links[-1]
        assert links[-1] == last
        found.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(*f[:3], len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3]), f[4]) if f else (0,) * 6 + ("",) for f in found]


@pytest.mark.parametrize("segment", [200, alignment.SEGMENT])
def test_equals_a_walk_over_the_tokens(spark, monkeypatch, segment):
    texts = [r.text for r in load(spark, data_dir("0.001"), "documents").collect()] + ODD
    monkeypatch.setattr(alignment, "CHUNK", 50_000)
    monkeypatch.setattr(alignment, "SEGMENT", segment)
    sides = alignment._sides(open(A, encoding="utf-8").read(), open(B, "rb").read())
    numbers = alignment._encoded(texts, *sides)
    expected = plain(texts)
    assert list(zip(*(numbers[c] for c in alignment.NUMBERS), numbers["groups_sha256"], strict=True)) == [(*e[:4], e[6]) for e in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS chunk", "text AS pairs")
    got = sorted(map(tuple, alignment.align(docs, A, B).collect()))
    assert got == [(k, *row) for k, row in enumerate(expected)]


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
