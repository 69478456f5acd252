"""Round trips of the sources and sinks, and restarts of the streaming jobs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.plans import operations, streams
from cohortlens.sources import csv as C
from cohortlens.sources import  results
from cohortlens.sources.tables import load
from cohortlens.streaming import snapshots
from cohortlens.streaming import scores as ST
from tests.conftest import data_dir


def test_results_batch_written_once(spark, tmp_path):
    root = str(tmp_path / "results")
    rows = load(spark, data_dir("0.001"), "pupils_g6").where(F.col("TypeDataset") == "Prediction")
    results.append_batch(rows, root, "b1", S.GRADE6_RESULT_SCHEMA)
    results.append_batch(rows, root, "b1", S.GRADE6_RESULT_SCHEMA)
    out = results.read_results(spark, root, S.GRADE6_RESULT_SCHEMA)
    assert out.count() == rows.count() and out.columns == S.GRADE6_RESULT_COLUMNS
    doubles = [f.name for f in S.GRADE6_RESULT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
    assert out.where(F.greatest(*[F.isnan(c).cast("int") for c in doubles]) == 1).count() == 0
    with pytest.raises(ValueError):
        results.append_batch(rows.drop("Fiche"), str(tmp_path / "bad"), "b2", S.GRADE6_RESULT_SCHEMA)
    assert not os.path.exists(tmp_path / "bad")


def test_typed_csv_by_header_name(spark, tmp_path):
    # made-up cohort file: shuffled header, leading zeros, an unparsable mark, empty fields
    path = tmp_path / "ERE4P_861000_2022_1_raw.csv"
    path.write_text("Fiche,ResultatFinal3eEcrire,Age30Septembre,Organisme\n"
                    "000012345,59.5,9,861000\n"
                    "000000007,abc,10,861000\n"
                    "000000008,,,861000\n"
                    "000000008,,,861000\n")
    schema = T.StructType([T.StructField("Organisme", T.StringType()), T.StructField("Fiche", T.StringType()),
                           T.StructField("Age30Septembre", T.LongType()),
                           T.StructField("ResultatFinal3eEcrire", T.DoubleType())])
    rows = C.read_typed_csv(spark, str(path), schema).collect()
    assert [r.Fiche for r in rows] == ["000012345", "000000007", "000000008", "000000008"]
    assert [r.ResultatFinal3eEcrire for r in rows] == [59.5, None, None, None]
    assert [r._rejected for r in rows] == [False, True, False, False]
    assert rows[0].Age30Septembre == 9 and rows[2].Age30Septembre is None
    keys = spark.createDataFrame([(path.name,), ("ERE6P_lrw_subset_1_2020_2_prediction.csv",), ("notes.csv",)], "f string")
    parsed = keys.select(*[v.alias(k) for k, v in C.file_keys(F.col("f")).items()]).collect()
    assert tuple(parsed[0]) == ("ERE4P", None, "861000", "2022", "1", "raw")
    assert tuple(parsed[1]) == ("ERE6P", "lrw_subset", "1", "2020", "2", "prediction")
    assert parsed[2].sujet is None


def _score_waves(spark, tmp_path, k=3):
    scores = load(spark, data_dir("0.001"), "model_scores")
    parts = scores.randomSplit([1.0] * k, seed=7)
    return scores, [(str(tmp_path / f"wave{i}"), p) for i, p in enumerate(parts)]


def test_late_deliveries_stream_survives_restarts(spark, tmp_path):
    scores, waves = _score_waves(spark, tmp_path)
    source = str(tmp_path / "incoming")
    for i, (_, part) in enumerate(waves):
        part.write.parquet(os.path.join(source, f"part{i}"))
        out = ST.run_late_deliveries(spark, source + "/*", str(tmp_path / "ck"), str(tmp_path / "sink"))
    batch = streams.late_score_deliveries(spark, data_dir("0.001"), str(tmp_path / "whole"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    assert out.agg(F.sum("n_deliveries")).first()[0] == scores.select("score_id").distinct().count()


def test_score_confusion_stream_equals_batch(spark, tmp_path):
    _, waves = _score_waves(spark, tmp_path)
    source = str(tmp_path / "incoming")
    labels = streams.grade4_test_labels(spark, data_dir("0.001"))
    for i, (_, part) in enumerate(waves):
        part.write.parquet(os.path.join(source, f"part{i}"))
        out = ST.run_score_confusion(spark, source + "/*", labels, str(tmp_path / "ck"), str(tmp_path / "sink"))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    got = sorted(map(tuple, out.where(total > 0).select(*ST.COUNT_KEY, "tn", "fp", "fn", "tp").collect()))
    scored = operations.labelled_latest_scores(spark, data_dir("0.001")).where(F.col("sujet") == "ERE4P")
    from cohortlens.operators.scores import scored_confusion
    want = sorted(map(tuple, scored_confusion(scored, ST.COUNT_KEY).select(*ST.COUNT_KEY, "tn", "fp", "fn", "tp").collect()))
    assert got == want


def test_score_confusion_reads_few_micro_batches(spark, tmp_path):
    """Made-up scores: every wave moves some pupils to the other side of the threshold, one out of range."""
    labels = spark.createDataFrame([("ERE4P", "1", "2020", "0", str(n), float(n % 2)) for n in range(6)],
                                   "sujet string, Organisme string, AnneePrediction string, Precision string, Fiche string, label double")
    source, latest = str(tmp_path / "incoming"), {}
    args = (spark, source + "/*", labels, str(tmp_path / "ck"), str(tmp_path / "sink"))
    for wave in range(7):
        rows = []
        for n in {wave % 6, (wave * 5 + 1) % 6, 5}:
            latest[n] = 7.0 if (n, wave) == (5, 3) else (0.9 if (n + wave) % 3 else 0.1)
            rows.append((wave * 10 + n, "ERE4P", "1", "2020", "0", str(n), None, 1, latest[n], datetime(2020, 1, 1 + wave), None))
        rows.append(rows[0])
        spark.createDataFrame(rows, ST.SCORE_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part{wave}"))
        out = ST.run_score_confusion(*args, merge_after=3)
        kept = [(n % 2, p > 0.5) for n, p in latest.items() if p <= 1]
        want = tuple(kept.count(x) for x in ((0, False), (0, True), (1, False), (1, True)))
        assert [tuple(r) for r in out.select("tn", "fp", "fn", "tp").collect()] == [want]
    scores = str(tmp_path / "sink" / "scores")
    last = max(snapshots.epochs(spark, os.path.join(scores, "changed")))
    before, since = ST.counted_before(spark, scores, last + 1)
    assert since < 3 and len({os.path.dirname(f) for f in before.inputFiles()}) == since + 1


def test_types_inferred_from_files(spark, tmp_path):
    # made-up files with different column orders
    (tmp_path / "ERE4P_1_2020_0_raw.csv").write_text("Fiche,a,b,c,d\n001,1,2,,x\n002,-3,2.5,,1\n")
    (tmp_path / "ERE4P_2_2020_0_raw.csv").write_text("d,c,b,a,Fiche\n 1,,1e3,99999999999999999999,3\n")
    got = {r["column_name"]: tuple(r)[1:] for r in C.inferred_types(C.records(C.read_lines(spark, str(tmp_path)))).collect()}
    assert got == {"Fiche": (3, "bigint", True), "a": (3, "double", False), "b": (3, "double", False),
                   "c": (0, None, False), "d": (3, "string", False)}
