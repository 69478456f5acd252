"""Property tests of the sweep on generated scored rows (made-up data)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.functions import grid_thresholds
from cohortlens.operators import metrics as M

GRID = grid_thresholds()
prob = st.one_of(st.sampled_from(GRID + [0.14, 0.28, 0.5, 0.56, 0.7000000000000001]),
                 st.floats(min_value=0.0, max_value=1.0, allow_nan=False))
row = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([0.0, 1.0]), prob)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_sweep_equals_naive_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, label double, p double")
    got = {(r.g, r.i): (r.tn, r.fp, r.fn, r.tp)
           for r in M.threshold_sweep(df.repartition(3), "label", "p", ["g"]).collect()}
    groups = {g for g, _, _ in rows}
    assert len(got) == 51 * len(groups)
    for g in groups:
        mine = [(y, p) for gg, y, p in rows if gg == g]
        for i, t in enumerate(GRID):
            tp = sum(1 for y, p in mine if y == 1 and p > t)
            fp = sum(1 for y, p in mine if y == 0 and p > t)
            fn = sum(1 for y, p in mine if y == 1) - tp
            tn = sum(1 for y, p in mine if y == 0) - fp
            assert got[(g, i)] == (tn, fp, fn, tp)
