"""The corpus pipeline, stage by stage, on small documents made up for the test."""

import random

import corpus_pipeline


def text(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 9))) for _ in range(words))


def test_each_stage_takes_out_what_it_should_and_nothing_else(spark, tmp_path):
    shared, item, insult = "A notice that many of the documents carry.", text(900, 30), "you zorgfrak"
    rows = {n: text(n) for n in range(60)}
    rows |= {n: f"{text(n)} {insult} {text(n + 500, 20)}" for n in range(60, 100)}
    rows |= {n: f"{text(n)}\n{shared}" for n in range(100, 104)}
    rows |= {110: rows[5], 111: f"{text(111)} {item} {text(112)}", 112: None, 113: "yes, the end"}
    labels = [(n, 1, int(60 <= n < 100)) for n in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    benchmark = [(1, item), (2, "the"), (3, "yes"), (4, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    # columns whose names the stages could have used themselves
    others = {c: "x" for c in ("_id", "_lines", "n_lines", "n_dropped", "_version", "_toxicity", "_leaked", "score")}
    docs = spark.createDataFrame([(n, t, len(t or ""), *others.values()) for n, t in rows.items()],
                                 "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in others))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stages, root = dict(corpus_pipeline.STAGES), str(tmp_path)

    kept = stages["toxicity"](spark, docs, root)
    assert {r.doc_id for r in kept.collect()} == set(rows) - set(range(60, 100)) and kept.columns == docs.columns
    lines = {r.doc_id: r.text for r in stages["line dedup"](spark, kept, root).collect()}
    assert [n for n in lines if shared in lines[n]] == [103] and len(lines) == len(rows) - 40
    single = {r.doc_id for r in stages["near-duplicates"](spark, kept, root).collect()}
    assert set(lines) - single == {110}
    clean = {r.doc_id for r in stages["benchmark decontamination"](spark, kept, root).collect()}
    assert set(lines) - clean == {111}
    result = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in result.collect()} == set(lines) - {110, 111}
