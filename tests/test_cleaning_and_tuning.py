"""Repeaters, imputed labels and the cross-validated setting, on small made-up pupils."""

from pyspark.sql import functions as F

from cohortlens import schemas as S
from cohortlens.operators.labels import impute_labels, remove_repeaters
from cohortlens.sources.tables import load


def test_repeaters_keep_their_first_year(spark):
    rows = spark.createDataFrame([("1", "a", "2019", 0), ("1", "a", "2020", 1), ("1", "a", "2019", 0), ("1", "b", "2020", None), ("1", "c", None, 0),
                                  (None, "a", "2021", 1)], "Organisme string, Fiche string, Annee string, again int")
    kept = sorted(map(repr, map(tuple, remove_repeaters(rows, ["Organisme"]).select("Organisme", "Fiche", "Annee").collect())))
    assert kept == sorted(map(repr, [("1", "a", "2019")] * 2 + [("1", "b", "2020"), ("1", "c", None), (None, "a", "2021")]))
    assert remove_repeaters(rows, ["Organisme"], F.col("again") == 1).count() == 4


def test_labels_come_from_the_latest_earlier_prediction(spark):
    rows = spark.createDataFrame([("1", "a", "2020", 1.0, None), ("1", "b", "2020", 1.0, 1.0), ("1", "none", "2020", None, float("nan")), ("1", "a", "2019", 1.0, None)],
                                 f"Organisme string, Fiche string, Annee string, {S.LABEL} double, {S.LABEL_ORIGINAL} double")
    scores = spark.createDataFrame([
        ("1", "a", "2020", 0.9, 1, "2020-09-01"), ("1", "a", "2020", 0.2, 2, "2021-02-01"), ("1", "a", "2020", 0.1, 3, "2021-02-01"), ("1", "a", "2020", 0.9, 4, "2021-08-01"),
        ("1", "a", "2020", 7.0, 5, "2021-03-01"), ("1", "b", "2020", 0.1, 6, "2021-02-01"), ("1", "none", "2021", 0.9, 7, "2021-02-01")],
        f"Organisme string, Fiche string, AnneePrediction string, {S.PROBABILITY} double, score_id long, at string").withColumn("scored_at", F.col("at").cast("timestamp"))
    got = {(r.Fiche, r.Annee): (r[S.LABEL], r.label_imputed) for r in impute_labels(rows, scores, "2020", "2021-07-01").collect()}
    assert got == {("a", "2020"): (0.0, True), ("b", "2020"): (1.0, False), ("none", "2020"): (None, False), ("a", "2019"): (1.0, False)}
