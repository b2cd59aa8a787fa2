"""The holdout significance test agrees with a brute-force computation from the arm counts."""

from __future__ import annotations

import math

import pytest
from acqlens.plans import catalog
from .conftest import data_dir


def _brute(c1, n1, c0, n0):
    p1, p0 = c1 / n1, c0 / n0
    pooled = (c1 + c0) / (n1 + n0)
    se = math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
    z = (p1 - p0) / se if se > 0 else None
    pval = None if z is None else math.erfc(abs(z) / math.sqrt(2))
    se_d = math.sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0)
    return z, pval, (p1 - p0 - 1.959963984540054 * se_d) * 100, (p1 - p0 + 1.959963984540054 * se_d) * 100


def test_matches_brute_force_on_the_sample(spark):
    path = data_dir("sf0.01")
    sig = {r.drop_id: r for r in catalog.holdout_lift_significance(spark, path).collect()}
    arms = {(r.drop_id, r.is_mailed): r for r in catalog.arm_summary(spark, path).collect()}
    assert sig
    for drop_id, row in sig.items():
        m, h = arms[(drop_id, 1)], arms[(drop_id, 0)]
        z, pval, lo, hi = _brute(m.converters, m.customers, h.converters, h.customers)
        assert row.mailed_customers == m.customers and row.holdout_customers == h.customers
        if z is None:
            assert row.z_score is None
            continue
        assert math.isclose(row.z_score, z, rel_tol=1e-9, abs_tol=1e-12)
        assert abs(row.p_value - pval) < 1e-6
        assert math.isclose(row.lift_ci95_low_pp, lo, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.lift_ci95_high_pp, hi, rel_tol=1e-9, abs_tol=1e-9)
