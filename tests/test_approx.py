"""Approximate jobs stay within their stated error of the exact values."""

import bisect

from cohortlens import schemas as S
from cohortlens.plans import hygiene, scaling
from cohortlens.testing import duck
from tests.conftest import data_dir


def test_approx_distinct_pupils_within_five_percent(spark):
    root = data_dir("0.01")
    got = {(r.Organisme, r.AnneePrediction): (r.n_rows, r.approx_pupils)
           for r in hygiene.approx_distinct_pupils(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT Organisme, AnneePrediction, count(*), count(DISTINCT Fiche) FROM "
        "(SELECT Organisme, AnneePrediction, Fiche FROM pupils_g4 UNION ALL "
        " SELECT Organisme, AnneePrediction, Fiche FROM pupils_g6) u GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for org, year, n, d in exact:
        rows, approx = got[(org, year)]
        assert rows == n
        assert abs(approx - d) <= 0.05 * d


def test_approx_scaler_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("0.01")
    got = scaling.approx_scaler_fit(spark, root).collect()
    con = duck(root)
    values = {}
    for f in S.GRADE4_SCALED_FEATURES:
        sql = (f"SELECT Organisme, AnneePrediction, Precision, list(v ORDER BY v) FROM ("
               f"SELECT Organisme, AnneePrediction, Precision, "
               f"CASE WHEN CAST({f} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {f} END AS v "
               f"FROM (SELECT DISTINCT * FROM pupils_g4) d WHERE TypeDataset IS NULL) t "
               f"WHERE v IS NOT NULL GROUP BY ALL")
        for o, y, p, vs in con.execute(sql).fetchall():
            values[(o, y, p, f)] = vs
    checked = 0
    for r in got:
        vs = values.get((r.Organisme, r.AnneePrediction, r.Precision, r.feature), [])
        assert r.n_values == len(vs)
        if not vs:
            assert r.center is None and r.scale is None
            continue
        n = len(vs)
        lo_rank = bisect.bisect_left(vs, r.center)
        hi_rank = bisect.bisect_right(vs, r.center)
        target = 0.5 * (n - 1)
        assert r.center in vs
        assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n
        checked += 1
    assert checked > 0
