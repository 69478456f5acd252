"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null matches null; the key columns appear once.

    No side is hinted: adaptive execution turns the join into a broadcast
    once the runtime size of a side is known to be below the broadcast
    threshold, and keeps a shuffle join otherwise. Columns other than the
    keys must have distinct names on the two sides.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    rest_l = [c for c in left.columns if c not in on]
    rest_r = [c for c in right.columns if c not in on]
    if how in ("full", "full_outer", "outer", "fullouter", "right", "right_outer"):
        keys = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in on]
    else:
        keys = [F.col(c) for c in on]
    return joined.select(*keys, *rest_l, *rest_r)
