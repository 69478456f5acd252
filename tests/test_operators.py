"""Edge cases of the operators on small frames built here (made-up pupils)."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.functions import band, classify, prediction_dates, safe_percent, school_year
from cohortlens.operators import metrics as M
from cohortlens.operators import plan as P
from cohortlens.operators import scaling
from cohortlens.operators import zones as Z

NAN = float("nan")


def test_band_edges(spark):
    marks = [-0.5, 0.0, 59.0, 59.5, 73.0, 73.5, 100.0, 100.5, None, NAN]
    df = spark.createDataFrame([(m,) for m in marks], "mark double")
    got = [r["b"] for r in df.select(band("mark").alias("b")).collect()]
    assert got == [None, 1, 1, 2, 2, 3, 3, None, None, None]


@pytest.mark.parametrize("fill, expected", [
    (False, [None, "zone_1", "zone_1", "zone_2", "zone_2", "zone_3", "zone_3", None, None]),
    (True, ["zone_1", "zone_1", "zone_1", "zone_2", "zone_2", "zone_3", "zone_3", "zone_1", "zone_1"]),
])
def test_zone_fill(spark, fill, expected):
    marks = [-0.5, 0.0, 59.0, 59.5, 73.0, 73.5, 100.0, 100.5, None]
    df = spark.createDataFrame([(m, 1.0) for m in marks] + [(m, 0.0) for m in marks] + [(50.0, None)],
                               "mark double, label double")
    zone, order = Z.zone_of("mark", "label", fill)
    got = [r["z"] for r in df.select(zone.alias("z")).collect()]
    assert got[:9] == expected
    assert got[9:18] == ["pass"] * 9
    assert got[18] == "zone_1"


def test_classify_is_strict_and_nan_safe(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,), (NAN,)], "p double")
    assert [r[0] for r in df.select(classify("p", 0.5)).collect()] == [0, 1, 0, 0]


TEN = [(1, 1.0, 0.9, 45.0), (2, 1.0, 0.7, 59.0), (3, 1.0, 0.56, 59.5), (4, 1.0, 0.5, 73.5),
       (5, 0.0, 0.8, 60.0), (6, 0.0, 0.52, 73.0), (7, 0.0, 0.28, 74.0), (8, 0.0, 0.14, 85.0),
       (9, 0.0, 0.1, 100.0), (10, 0.0, 0.02, 90.0)]


@pytest.fixture
def ten(spark):
    return spark.createDataFrame([("o", *r) for r in TEN], "org string, id int, label double, probability double, mark double")


def test_ten_pupils_sweep(ten):
    sweep = {r["i"]: r for r in M.threshold_sweep(ten, "label", "probability", ["org"]).collect()}
    assert len(sweep) == 51
    r0, r25, r50 = sweep[0], sweep[25], sweep[50]
    assert (r0.tn, r0.fp, r0.fn, r0.tp) == (0, 6, 0, 4)
    assert (r25.tn, r25.fp, r25.fn, r25.tp) == (4, 2, 1, 3)
    assert (r50.tn, r50.fp, r50.fn, r50.tp) == (6, 0, 4, 0)
    assert r25.fnr == pytest.approx(0.25) and r25.mcc == pytest.approx(0.408248, abs=1e-6)
    assert r25.f1_weighted == pytest.approx(0.70303, abs=1e-5)
    assert r25.balanced_accuracy == pytest.approx(0.708333, abs=1e-6)
    assert r25.weighted_score == pytest.approx(0.8125)
    assert r0.f1_weighted == pytest.approx(0.228571, abs=1e-6) and r50.f1_weighted == pytest.approx(0.45)
    assert r50.weighted_score == pytest.approx(9.0) and r0.predicted_to_actual == pytest.approx(2.5)
    assert sweep[35].threshold == 35 * 0.02


def test_sweep_matches_direct_counts(ten):
    sweep = {r["i"]: r for r in M.threshold_sweep(ten, "label", "probability", ["org"]).collect()}
    for i, row in sweep.items():
        t = i * 0.02
        tp = sum(1 for r in TEN if r[1] == 1 and r[2] > t)
        fp = sum(1 for r in TEN if r[1] == 0 and r[2] > t)
        assert (row.tp, row.fp) == (tp, fp)


def test_sweep_laws_on_grid_ties(spark):
    rows = [("a", float(k % 2), p) for k, p in enumerate([0.14, 0.28, 0.56, 0.5, 0.0, 1.0, 0.7000000000000001, 0.7])]
    df = spark.createDataFrame(rows, "g string, label double, p double")
    sweep = sorted(M.threshold_sweep(df, "label", "p", ["g"]).collect(), key=lambda r: r.i)
    for a, b in zip(sweep, sweep[1:]):
        assert b.tp <= a.tp and b.fp <= a.fp
    for r in sweep:
        assert r.tn + r.fp + r.fn + r.tp == len(rows)
        t = r.i * 0.02
        assert r.tp == sum(1 for _, y, p in rows if y == 1 and p > t)


def test_zone_recall_ten_pupils(ten):
    zoned = ten.withColumn("zone", Z.zone_of("mark", "label", False)[0]).withColumn(
        "predicted", classify("probability", 0.5))
    got = {r.zone: (r.actual, r.predicted, r.percent) for r in Z.zone_recall(zoned, ["org"], "label", "predicted").collect()}
    assert got == {"zone_1": (2, 2, 100.0), "zone_2": (1, 1, 100.0), "zone_3": (1, 0, 0.0),
                   "pass": (0, 0, 0.0), "total": (4, 3, 75.0)}


def test_one_class_group_is_invalid(spark):
    df = spark.createDataFrame([("a", 0.0, 0.1), ("a", 0.0, 0.2), ("b", 1.0, 0.9), ("b", 0.0, 0.1)],
                               "g string, label double, p double")
    got = {r.g: r for r in M.binary_metrics(df, "label", "p", ["g"]).collect()}
    assert got["a"].valid is False and got["a"].fnr is None and got["a"].mcc == 0.0
    assert got["b"].valid is True and got["b"].mcc == pytest.approx(1.0)


def test_mcc_does_not_overflow(spark):
    big = spark.createDataFrame([(4_000_000_000, 3_000_000_000, 2_000_000_000, 5_000_000_000)],
                                "tn long, fp long, fn long, tp long")
    got = M.with_metrics(big).first().mcc
    tn, fp, fn, tp = 4e9, 3e9, 2e9, 5e9
    want = (tp * tn - fp * fn) / math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    assert got == pytest.approx(want)


def test_best_threshold_ties_to_lower_index(spark):
    sweep = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 0.5), ("a", 2, 0.5), ("b", 0, None)],
                                  "g string, i int, weighted_score double")
    got = {r.g: r for r in M.best_threshold(sweep, ["g"]).collect()}
    assert got["a"].best_index == 1 and got["a"].threshold == 0.02
    assert got["b"].best_index is None


def test_scaler_examples(spark):
    rows = [("x", v) for v in (10.0, 20.0, 30.0, 100.0, None)] + [("y", 7.0)] * 3 + [("z", None)]
    train = spark.createDataFrame(rows, "g string, f double")
    p = {r.g: r for r in scaling.fit_scaler(train, ["f"], ["g"]).collect()}
    assert (p["x"].center, p["x"].scale) == (25.0, 90.0)
    assert (p["y"].center, p["y"].scale) == (7.0, 1.0)
    assert p["z"].center is None and p["z"].scale is None
    iqr = scaling.fit_scaler(train.where("g = 'x'"), ["f"], ["g"], (25.0, 75.0)).first()
    assert iqr.scale == 30.0
    params = scaling.fit_scaler(train, ["f"], ["g"])
    test = spark.createDataFrame([("x", 55.0), ("x", 190.0), ("x", None), ("y", 9.0), ("q", 1.0)], "g string, f double")
    scaled = scaling.apply_scaler(test, params, ["f"], ["g"])
    got = [r.f for r in scaled.collect()]
    assert got[0] == pytest.approx(1 / 3) and got[1] == pytest.approx(165 / 90)
    assert got[2] is None and got[3] == 2.0 and got[4] is None
    back = [r.f for r in scaling.invert_scaler(scaled, params, ["f"], ["g"]).collect()]
    assert back[0] == pytest.approx(55.0) and back[1] == pytest.approx(190.0) and back[3] == pytest.approx(9.0)


def test_moment_fallback_is_per_group(spark):
    marks = {"0": "m0", "1": "m1", "2": "m2"}
    df = spark.createDataFrame([
        ("a", "2", 50.0, 60.0, None), ("a", "2", 51.0, 61.0, None),
        ("b", "2", 50.0, None, 70.0), ("b", "2", 51.0, None, None),
        ("c", "1", 40.0, None, 80.0),
    ], "g string, Precision string, m0 double, m1 double, m2 double")
    got = {(r.g, r.m0): (r.mark_column, r.mark) for r in Z.mark_for_moment(df, marks, ["g", "Precision"]).collect()}
    assert got[("a", 50.0)] == ("m1", 60.0)
    assert got[("b", 51.0)] == ("m2", None)
    assert got[("c", 40.0)] == ("m0", 40.0)


PLAN = [
    ("0", "", "0"), ("1", "Complete", "0"), ("1", "Erreur", "0"), ("1", "Complete", "1"), (None, None, None),
]


def test_pending_rules(spark):
    rows = [("ERE4P", str(k), "2020", "0", a, b, c) for k, (a, b, c) in enumerate(PLAN)]
    plan = spark.createDataFrame(rows, "sujet string, no_organisme string, prediction_pour_annee string, "
                                       "prediction_numero string, IN_est_fait string, IN_code_sortie string, TP_est_fait string")
    ingest = {r.no_organisme for r in P.pending_ingest(plan).collect()}
    assert ingest == {"0", "4"}
    train = {r.no_organisme: (r.eligible_normal, r.eligible_imputation) for r in P.pending_train(plan).collect()}
    assert train == {"0": (False, True), "1": (True, True), "2": (False, True), "4": (True, True)}


def test_dates_and_percent(spark):
    df = spark.createDataFrame([("2020-06-30 23:00:00",), ("2020-07-01 00:00:00",)], "t string").select(
        F.to_timestamp("t").alias("t"))
    assert [r[0] for r in df.select(school_year("t")).collect()] == ["2019", "2020"]
    d1, d2, d3 = prediction_dates(F.lit("2020"))
    r = spark.range(1).select(d1.alias("a"), d2.alias("b"), d3.alias("c")).first()
    assert (str(r.a.date()), str(r.b.date()), str(r.c.date())) == ("2020-09-01", "2020-12-15", "2021-04-15")
    pct = spark.createDataFrame([(4, 3), (0, 2)], "a long, p long").select(safe_percent("a", "p")).collect()
    assert [x[0] for x in pct] == [75.0, 0.0]


def test_average_precision_small(spark):
    df = spark.createDataFrame([("a", 1.0, 0.9), ("a", 0.0, 0.8), ("a", 1.0, 0.7), ("a", 0.0, 0.7),
                                ("b", 0.0, 0.3)], "g string, label double, p double")
    got = {r.g: r for r in M.average_precision(df, "label", "p", ["g"]).collect()}
    # points: v=0.9 (P=1, R=.5), v=0.8 (P=.5, R=.5), v=0.7 (P=.5, R=1)
    assert got["a"].average_precision == pytest.approx(0.5 * 1.0 + 0.5 * 0.5)
    assert got["a"].pr_auc == pytest.approx(0.5 * (1 + 1) / 2 + 0.5 * (0.5 + 0.5) / 2)
    assert got["b"].average_precision is None and got["b"].n_pos == 0


def test_pending_rows_keep_only_pending_cohorts(spark):
    rows = [("ERE4P", str(k), "2020", "0", a, b, c) for k, (a, b, c) in enumerate(PLAN)]
    plan = spark.createDataFrame(rows, "sujet string, no_organisme string, prediction_pour_annee string, "
                                       "prediction_numero string, IN_est_fait string, IN_code_sortie string, TP_est_fait string")
    data = spark.createDataFrame([(str(k), "2020", "0", k) for k in range(6)],
                                 "Organisme string, AnneePrediction string, Precision string, v int")
    got = {r.Organisme for r in P.pending_rows(data, plan, "train", "ERE4P").collect()}
    assert got == {"1", "4"}
    got = {r.Organisme for r in P.pending_rows(data, plan, "ingest", "ERE4P").collect()}
    assert got == {"0", "4"}
    assert P.pending_rows(data, plan, "ingest", "ERE6P").count() == 0


def test_require_no_nulls_fails_the_job(spark):
    from pyspark.errors import PySparkException

    from cohortlens.operators.cleaning import require_no_nulls

    ok = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    assert require_no_nulls(ok, ["v"]).count() == 2
    bad = spark.createDataFrame([("a", 1.0), ("b", NAN)], "k string, v double")
    with pytest.raises(Exception) as err:
        require_no_nulls(bad, ["v"]).select("k").collect()
    assert isinstance(err.value, (PySparkException, Exception))
    assert "null value in a checked column" in str(err.value)


def test_conform_rejects_missing_columns_before_running(spark):
    from cohortlens.operators.cleaning import conform

    df = spark.createDataFrame([("a",)], "IdClient string")
    with pytest.raises(ValueError):
        conform(df, S.GRADE6_RESULT_SCHEMA)
