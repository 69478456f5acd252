"""Scalar column functions: all built from Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default mark bands of the risk zones: right-closed, lowest edge included.
DEFAULT_EDGES = (0.0, 59.0, 73.0, 100.0)

# Number of classification thresholds of the sweep: i * 0.02 for i = 0..50.
GRID_SIZE = 51
GRID_STEP = 0.02


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def value_missing(c: str | Column, floating: bool = True) -> Column:
    """True when the value is null, or NaN for floating columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def band(mark: str | Column, edges: Sequence[float] = DEFAULT_EDGES) -> Column:
    """Band number 1..len(edges)-1 of a mark, right-closed with the lowest edge included.

    Marks outside the edges, null or NaN get a null band. Unlike Spark's
    Bucketizer, which is left-closed, 59 is band 1 and 59.5 band 2 with the
    default edges.
    """
    m = nan_to_null(mark)
    expr = F.when((m >= edges[0]) & (m <= edges[1]), F.lit(1))
    for k in range(2, len(edges)):
        expr = expr.when((m > edges[k - 1]) & (m <= edges[k]), F.lit(k))
    return expr


def classify(prob: str | Column, threshold: float | Column = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0; null or NaN give 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(nan_to_null(prob) > t, F.lit(False)).cast("int")


def safe_percent(actual: str | Column, predicted: str | Column) -> Column:
    """predicted * 100 / actual, or 0.0 unless actual is positive."""
    a, p = _col(actual), _col(predicted)
    return F.when(a > 0, p.cast("double") * 100.0 / a).otherwise(F.lit(0.0))


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    days = ((micros - F.pmod(micros, day_micros)) / day_micros).cast("int")
    return F.date_from_unix_date(days)


def school_year(ts: str | Column) -> Column:
    """School year (four-digit text) of a timestamp's UTC date: July onwards is that year."""
    d = utc_day(ts)
    y = F.year(d) - (F.month(d) < 7).cast("int")
    return F.lpad(y.cast("string"), 4, "0")


def prediction_dates(year: str | Column) -> tuple[Column, Column, Column]:
    """Default planned prediction dates of school year Y, at midnight UTC:
    Y-09-01, Y-12-15 and (Y+1)-04-15. Null unless Y is four digits."""
    y = _col(year)
    yi = F.when(y.rlike("^[0-9]{4}$"), y.cast("int"))
    zero = F.lit(0)

    def midnight(y: Column, month: int, day: int) -> Column:
        return F.make_timestamp(y, F.lit(month), F.lit(day), zero, zero, zero, F.lit("UTC"))

    return midnight(yi, 9, 1), midnight(yi, 12, 15), midnight(yi + 1, 4, 15)


def grid_thresholds(size: int = GRID_SIZE, step: float = GRID_STEP) -> list[float]:
    """The sweep grid as doubles: index i maps to i * step (so 35 gives 0.7000000000000001)."""
    return [i * step for i in range(size)]


def logistic(intercept: float, weights: dict[str, float]) -> Column:
    """Probability 1 / (1 + exp(-z)) of a fixed logistic model; a null or NaN feature gives null."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * nan_to_null(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
