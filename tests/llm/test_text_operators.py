"""Each corpus operator against a plain version over the same small documents."""

import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import bpe, decontamination, html_text, line_dedup, lz_fingerprint, queries, sharding, simhash, token_files, toxicity, urls

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def by_id(df):
    return {r[0]: r for r in df.collect()}


# Token files


def test_token_files_round_trip(documents, texts):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    marked = documents.withColumn("text", F.when(F.col("id") % 9 == 8, F.concat(F.coalesce("text", F.lit("")), F.lit("  <|endoftext|> \n  end"))).otherwise(F.col("text")))
    files = token_files.write(marked, path, end_id=2, length=64)
    got = by_id(token_files.read_documents(files))
    library, start = Tokenizer.from_file(path), 0
    for doc_id, text, _ in sorted(marked.collect()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == len(texts)


def test_token_file_gives_any_sequence_without_a_copy(spark, documents):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    one = token_files.write(documents.coalesce(1), path, end_id=2, length=32).orderBy("part").collect()
    for row in one:
        file = token_files.TokenFile(row["path"])
        sequences = [file[n] for n in range(len(file))]
        assert sum(mask.true_count for _, mask in sequences) == row["n_tokens"]
        assert all(len(ids) == 32 and not ids.flags.owndata for ids, _ in sequences)
        with pytest.raises(IndexError):
            file[len(file)]


def test_token_files_of_an_empty_table_and_null_ids(spark):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    rows = spark.createDataFrame([(None, "b"), (None, None), (5, "c")], "doc_id long, text string")
    got = token_files.read_documents(token_files.write(rows, path, end_id=2)).collect()
    assert sorted((r["id"] or 0, r["n_tokens"]) for r in got) == [(0, 1), (0, 2), (5, 2)]
    assert token_files.read_documents(token_files.write(rows.limit(0), path, end_id=2)).count() == 0


# BPE


def test_bpe_equals_the_tokenizers_library(documents, texts):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(bpe.decode(bpe.encode(documents, path), path).select("doc_id", "text", "token_ids", "decoded", bpe.token_count()))
    assert len(got) == len(texts)
    for row in got.values():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row[4] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_bpe_of_special_tokens_long_words_and_odd_characters():
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        coder = bpe.WordBPE(f.read())
    texts = ["a<|endoftext|>b <|startoftext|>", "ab" * 900, "ΟΔΟΣ Σ ς", "a\x1cb\x85c", "İ ĳ ǅ ﬁ ẞ", "I'll DON'T 's", "é e\u0301", "12345"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


# Toxicity


def test_toxicity_finds_held_out_documents(spark, texts):
    rows = [(n, f"{t} grumblewort {t[:9]} snarkvile" if n % 5 == 0 else t) for n, t in enumerate(x or "" for x in texts * 3)]  # made-up insults
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels, learn_from=F.col("doc_id") % 3 != 1)
    scored = toxicity.score(documents, model).where("doc_id % 3 = 1").collect()
    assert np.mean([(r["toxicity"] >= toxicity.BORDER_SCORE) == (r["doc_id"] % 5 == 0) for r in scored]) > 0.97
    assert all(0 <= r["toxicity"] <= 1 for r in scored)


def test_toxicity_allows_for_chance_in_long_texts(spark):
    word = toxicity.expressions("grumblewort")  # a made-up insult
    notable = spark.sparkContext.broadcast((word, np.full((3, 1), 4, np.float32)))
    texts = ["grumblewort", "grumblewort " + " ".join(map(str, range(5000))), "fine"]
    rated = toxicity.rate(spark.createDataFrame([(t,) for t in texts], "text string"), notable).collect()
    short, long, none = (next(r["rating"] for r in rated if r["text"] == t) for t in texts)
    assert none == 0 < 3 < long < short == 4


def test_toxicity_without_labels_calls_nothing_toxic(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents, none)
    assert toxicity.score(documents, model).where(F.col("toxicity") >= toxicity.BORDER_SCORE).count() == 0


def test_probabilities_of_all_expressions_sum_to_one(spark):
    counts = np.random.default_rng(1).integers(0, 5, 500)
    rows = spark.createDataFrame([(int(c),) for c in counts], "n long")
    share = toxicity.probability(F.col("n"), int(counts.sum()), int((counts > 0).sum()), len(counts))
    assert np.isclose(rows.agg(F.sum(share)).first()[0], 1)


@pytest.mark.parametrize("words, toxic", [("go home now you all are good people", "go people"), ("ты мой друг и мы идём в лес", "лес друг"), ("你是我的好朋友", "友你")])
def test_toxicity_of_ordinary_words_and_any_script(spark, words, toxic):
    """Made-up texts: the same words in every document, and in toxic ones two of them side by side as nowhere else."""
    rnd = np.random.default_rng(2)
    parts, gap = (words.split(), " ") if " " in words else (list(words), "")

    def text(bad):
        while True:
            made = gap.join(rnd.choice(parts, 30))
            if toxic not in made:
                return made + gap + toxic if bad else made

    rows = [(n, text(n % 5 == 0)) for n in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels, learn_from=F.col("doc_id") % 3 != 1)
    scored = toxicity.score(documents, model).where("doc_id % 3 = 1").collect()
    assert np.mean([(r["toxicity"] >= toxicity.BORDER_SCORE) == (r["doc_id"] % 5 == 0) for r in scored]) > 0.97


# URL filter


def test_url_rules(spark):
    listed = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), (None, "/", "block")],
                                   "host string, path string, verdict string")
    cases = {"http://a.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"), "https://org/": ("org", "/", "org/", "allow"),
             "http://example.org": ("example.org", "", None, "allow"), "x://shop.com/de/#y": ("shop.com", "/de/", "com/de/", "block"),
             "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"), "http://telecom/de/": ("telecom", "/de/", None, "allow"),
             "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u,) for u in cases] * 2, "url string")
    got = urls.judge(pages, listed).collect()
    assert len(got) == 2 * len(cases)
    assert all(tuple(r)[1:] == cases[r["url"]] for r in got)
    assert urls.judge(pages, listed.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == 2 * len(cases)


# Sharding


def test_document_shards_by_the_edited_map(spark, tmp_path):
    rows = [(n, f"text {n} " * 9) for n in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.document_shards(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and {r["rebalanced_shard"] for r in got} == set(range(queries.SHARDS + 1))
    moved = [r for r in got if r["rebalanced_shard"] != r["shard"]]
    assert 0 < len(moved) < 0.1 * len(rows) and all(r["grown_shard"] is None for r in got)


def test_shards_are_near_equal_and_gapless(spark, documents):
    records = documents.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"), sharding.slot_of("doc_id", "text").alias("virtual_slot"))
    sizes = sharding.slot_sizes(records)
    shards = sharding.assign(sizes, 4)
    folder = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir"), f"map-{os.getpid()}")
    placed = sharding.place(records, sharding.store_map(spark, folder, 1, shards, sizes), ["doc_id"]).collect()
    places, loads = defaultdict(list), defaultdict(int)
    for r in placed:
        places[r["shard"]].append(r["place"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(placed) == documents.count()
    assert max(loads.values()) < 1.05 * min(loads.values())
    grown = sharding.rebalance(shards, sizes, 5)
    moved = [s for s in shards if grown[s] != shards[s]]
    assert len(moved) < 0.35 * len(shards)
    new_loads = [sum(sizes[s][0] for s in grown if grown[s] == k) for k in range(5)]
    assert max(new_loads) < 1.05 * min(new_loads)
    assert sharding.rebalance(shards, sizes, 4, tolerance=0.05) == shards
    sharding.store_map(spark, folder, 2, grown, sizes)
    assert {r["slot"]: r["shard"] for r in sharding.read_map(spark, folder, 1).collect()} == shards


# Fingerprints


def test_fingerprints_tell_likeness(documents):
    prints = lz_fingerprint.fingerprint(documents.select("doc_id", "text"))
    longer = prints.withColumn("edited", F.concat("text", F.lit(" and some words more"))).where("length(text) > 400 and text not like 'xx%'")
    both = lz_fingerprint.fingerprint(longer, "edited", "other").select(lz_fingerprint.likeness("fingerprint", "other"), lz_fingerprint.likeness("other", "other"))
    assert all(0.6 < r[0] <= 1 and r[1] == 1 for r in both.collect())
    texts = prints.groupBy(F.coalesce("text", F.lit(""))).agg(F.count_distinct("fingerprint").alias("n"))
    assert texts.where("n > 1").count() == 0


def test_parse_gives_the_shortest_new_phrases():
    assert lz_fingerprint.parse("aaabab") == [1, 3, 4, 6]
    assert lz_fingerprint.parse("") == []


# Line dedup


def plain_line_dedup(rows):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_line_dedup_equals_the_plain_version(documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(documents).collect()}
    want = plain_line_dedup(rows)
    assert got == want and sum(x[2] for x in want.values()) > 20


def test_line_dedup_of_null_ids_and_empty_tables(spark):
    line = "a line of more than twenty characters"
    rows = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_lines(rows).collect())
    assert got == [(0, ""), (0, ""), (1, ""), (2, line)]
    assert line_dedup.drop_repeated_lines(rows.limit(0)).count() == 0


# Decontamination


def plain_words(text):
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()


def test_decontamination_equals_the_plain_version(spark, texts, documents):
    source = [plain_words(t) for t in texts if t and len(plain_words(t)) > 40]
    items = [" ".join(w[3 : 3 + n]) for w, n in zip(source, (1, 3, 5, 6, 9, 14, 25, 33) * 4, strict=False)]
    items += [i + " but it ends otherwise" for i in items[4:16]] + ["", "!!", "never seen words in any text at all"]
    benchmark = spark.createDataFrame([(n, t) for n, t in enumerate(items)] + [(None, None)], "item_id long, text string")

    def shingles(words, width):
        return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}

    want = {}
    for n, item in enumerate(items):
        words = plain_words(item)
        own = shingles(words, min(5, len(words))) if words else set()
        for doc_id, text, _ in documents.collect() if own else []:
            share = len(own & shingles(plain_words(text), min(5, len(words)))) / len(own)
            if share >= 0.8:
                want[doc_id, n] = round(share, 6)
    found = decontamination.find_leaks(documents, benchmark, least_words=1)
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 6) for r in found.collect()} == want and len(want) > 30
    kept = decontamination.drop_leaked(documents, found)
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in documents.collect()} - {d for d, _ in want}
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


# SimHash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x00", "\x00").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("distance", [0, 3, 8])
def test_simhash_components_equal_the_plain_version(documents, distance):
    got = by_id(simhash.near_duplicates(documents, distance=distance))
    prints = {r["doc_id"]: plain_simhash(r["text"]) for r in documents.collect()}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(prints, distance)


def test_links_join_a_crowd_of_near_fingerprints():
    rnd = np.random.default_rng(3)
    centre = rnd.integers(0, 2**63, 1, np.uint64)
    crowd = np.unique(np.concatenate([centre ^ (np.uint64(1) << rnd.integers(0, 64, 1).astype(np.uint64)) ^ (np.uint64(1) << rnd.integers(0, 64, 1).astype(np.uint64)) for _ in range(300)]))
    links = [(int(b), at) for near, at in simhash.linked(crowd, 3) for b in near]
    assert len(links) == len(crowd) - 1


def test_simhash_of_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "entirely other words here"), (9, "entirely other words here"), (7, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(rows).collect())
    assert got == [(0, 4), (4, 4), (4, 4), (7, 7), (9, 4)]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


# HTML

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>My site <h2>Motto</h2></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies.<p>A lot of them.</div><!-- ad --><div class="ad">Buy this now, it is very cheap today.</div>
{0}<aside>Other news</aside><div id="comments"><p>First!</p><p>A reader's long comment on what the article says about it.</p></div>
<form>Mail <input name=m><button>Send</button></form><footer>&copy; Site</footer></body></html>"""  # a made-up page


def page(content):
    return PAGE.replace("{0}", content)


def test_html_keeps_the_whole_article():
    body = "<h1>Fish &amp; chips</h1><p><b>Bold start<br><p>Next  one\n here.</p><p>Ok.</p><div class='ad'>Buy!</div><p>5 &lt; 6</p>"
    want = "Fish & chips\n\nBold start\n\nNext one here.\n\nOk.\n\n5 < 6"
    assert html_text.main_text(page(f"<article>{body}</article>")) == want
    long = body.replace("Ok.", "A paragraph of ordinary length, as articles have them, with a <a href='x'>link</a> in it.")
    assert html_text.main_text(page(f"<div class=content>{long}</div>")).split("\n\n")[::5] == ["Fish & chips"]


def test_html_marks_only_weigh_the_text():
    paragraphs = [f"Paragraph {n} of ordinary length, as articles have them, in plain words." for n in range(6)]
    body, menu = "".join(f"<p>{p}</p>" for p in paragraphs), "<nav>" + "<li><a href='/a'>Elsewhere</a>" * 4 + "</nav>"
    for html in (f"{menu}<div>{body}</div>{menu}<article><h3>Another story</h3><p>A teaser.</p></article>",
                 f"<form>{menu}<div>{body}</div><footer>All rights reserved.</footer></form>",
                 f"<div class='sidebar right'>{menu}{body}</div>",
                 f"{menu}<div class='content no-sidebar'>{body}</div>{menu}<p>Made by us.</p>"):
        assert html_text.main_text(html) == "\n\n".join(paragraphs)


PARAGRAPHS = [f"Paragraph {n} of ordinary length, as articles have them, in plain words." for n in range(6)]
BODY, MENU = "".join(f"<p>{p}</p>" for p in PARAGRAPHS), "<nav>" + "<li><a href='/a'>Elsewhere</a>" * 4 + "</nav>"


@pytest.mark.parametrize("html, last", [
    (f"<article>{BODY}<p title=\"a\"b\">A stray quote.</p></article>", "A stray quote."),
    (f"<article>{BODY}<p title='a > b'>Quoted.</p></article>", "Quoted."),
    (f"<article>{BODY}<div class='share-price'>It rose.</div><div class='share-buttons'>Tell others</div></article>", "It rose."),
    (f"<article>{BODY}</article><article><h3>Another story</h3><p>A teaser.</p></article>", None),
    (f"<div>{BODY}{MENU}<p>The end.</p></div><p>Made by us.</p>", "The end."),
    (f"<article>{BODY}<p>One <span class=ad>Buy!</span></p><b><p>Two</b></p></article>", "One\n\nTwo"),
    (f"<article>{BODY}<p>&#{'9' * 5000};&#{'0' * 5000}65;</p></article>", "\ufffdA"),
])
def test_html_of_common_markup(html, last):
    assert html_text.main_text(html) == "\n\n".join(PARAGRAPHS + [last] * (last is not None))


def test_html_windows_choose_the_text_where_nothing_is_marked():
    links = "<div><a href='/b'>Elsewhere on this site</a></div>" * 4
    notes = f"{links}<div>Fine day</div>{links}"
    html = f"{notes}<div>{BODY}</div>{notes}"
    assert html_text.main_text(html) == "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<nav><p>", "<li><ul>", "<script>", "<b><div></b>", "&#0", "<article>"])
def test_html_time_grows_with_the_page(part):
    begun = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 30


def test_html_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "<article>a<script>b"), (5, page(""))], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "a", 5: ""}


