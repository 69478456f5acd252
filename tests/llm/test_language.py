"""Language identification: held-out accuracy on the documents, and made-up languages and odd texts."""

import random

from pyspark.sql import functions as F

from cohortlens.llm import language
from cohortlens.sources.tables import load
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    docs = load(spark, data_dir("0.01"), "documents")
    apart = F.col("doc_id") % 4 == 2
    found = language.predict(docs, language.fit(docs, learn_from=~apart)).join(docs.select("doc_id", "lang"), "doc_id")
    right, n, low, high = found.where(apart & F.col("lang").isNotNull()).agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1)), F.min("score"), F.max("score")).first()
    assert right >= 0.98 * n and low >= 0 and high <= 1


def made_up(syllables: str, words: int, seed: int) -> str:
    """Words of an invented language, made up for the test from its syllables."""
    draw, parts = random.Random(seed), syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


SOUNDS = {"cs": "ře ka ně mu", "pl": "ścz ka nie mu", "uk": "ві ка ні му", "el": "θε κα νη μου", "x-own": "qo qa xi"}


def test_families_and_odd_texts(spark):
    rows = [(k, made_up(s, 30, k), lang, "") for lang, s in SOUNDS.items() for k in range(40)] + [(1, None, "pl", ""), (2, "12 ...", "pl", ""), (3, "ka", None, "")]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string, score string"), learn_from=F.lit(True))
    assert model.languages == sorted(SOUNDS)
    assert len(set(model.family)) == 3 and len(model.pairs) == 3  # the Slavic ones are told apart in pairs
    asked = [(lang, made_up(s, 20, 999), 5) for lang, s in SOUNDS.items()] + [("und", None, 5), ("und", "", 5), ("und", "12, 13 !", 5)]
    asked += [("el", made_up(SOUNDS["el"], 400_000, 3), 5), ("pl", asked[1][1], 5)]
    got = language.predict(spark.createDataFrame(asked, "name string, text string, lang_pred int"), model, id_column="name").collect()
    assert sorted(r.name for r in got) == sorted(a[0] for a in asked)
    assert all(r.name == r.lang_pred and 0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert language.fit(docs, learn_from=F.lit(True)) is None
    assert language.predict(docs, None).collect() == [(1, "und", 0.0)]
    assert language.predict(docs.limit(0), None).isEmpty()


def test_long_texts_count_as_the_sum_of_their_words():
    words = made_up(SOUNDS["pl"], 3000, 1)
    assert (language.ngram_counts([words + " " + words]) == 2 * language.ngram_counts([words])).all()
