"""Approximate analyses stay within their stated error against exact answers."""

from __future__ import annotations

import math

from acqlens.plans import catalog

from .conftest import data_dir, duck


def test_approx_cohort_customers_error_bounds(spark):
    path = data_dir("sf0.01")
    got = {(str(r[0]), r[1]): r[2] for r in catalog.approx_cohort_customers(spark, path).collect()}
    exact = duck(path).execute(
        """
        SELECT CAST(date_trunc('month', c.first_order_date) AS DATE), ch.channel_name, COUNT(DISTINCT c.customer_id)
        FROM customers c JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
        GROUP BY 1, 2
        """
    ).fetchall()
    want = {(str(a), b): n for a, b, n in exact}
    assert set(got) == set(want)
    errors = [abs(got[k] - n) for k, n in want.items()]
    assert all(e <= max(2, 0.10 * want[k]) for e, k in zip(errors, want))
    close = sum(1 for e, k in zip(errors, want) if e <= max(2, 0.05 * want[k]))
    assert close >= 0.95 * len(want)


def test_ltv_quantiles_are_member_values_within_rank_error(spark):
    path = data_dir("sf0.01")
    got = {r[0]: r for r in catalog.ltv_quantiles_by_channel(spark, path).collect()}
    rows = duck(path).execute(
        """
        WITH members AS (
            SELECT DISTINCT c.customer_id, ch.channel_name
            FROM customers c JOIN marketing_channels ch ON ch.channel_id = c.acquisition_channel_id
        ),
        ltv AS (
            SELECT customer_id, SUM(gross_revenue) FILTER (WHERE is_size_exchange = 0) AS v
            FROM customer_orders GROUP BY customer_id
        )
        SELECT m.channel_name, CAST(COALESCE(l.v, 0) AS DOUBLE)
        FROM members m LEFT JOIN ltv l ON l.customer_id = m.customer_id
        """
    ).fetchall()
    values: dict[str, list[float]] = {}
    for name, v in rows:
        values.setdefault(name, []).append(v)
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name][1] == n
        for q, v in zip((0.5, 0.9, 0.99), got[name][2:]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{name}: {v} is not a member value"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
