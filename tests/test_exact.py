"""Exact rounding of ratios agrees with decimal arithmetic, half away from zero."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acqlens.functions.exact import round_ratio


def _expected(n: int, d: int, k: int):
    if d == 0:
        return None
    sign = -1 if (n < 0) != (d < 0) else 1
    num, den = abs(n) * 10**k, abs(d)
    whole, rest = divmod(num, den)
    if 2 * rest >= den:
        whole += 1
    return sign * whole / 10**k


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**6), 10**6), st.sampled_from([0, 1, 2])),
        min_size=1,
        max_size=40,
    )
)
def test_round_ratio_matches_integer_rounding(spark, cases):
    df = spark.createDataFrame(cases, "n long, d long, k int")
    outs = {}
    for k in (0, 1, 2):
        sub = df.where(F.col("k") == k).select("n", "d", round_ratio("n", "d", k).alias("r")).collect()
        for row in sub:
            outs[(row.n, row.d, k)] = row.r
    for n, d, k in cases:
        assert outs[(n, d, k)] == _expected(n, d, k)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (1005, 1000)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 2.5, -2.5, 1.01]
