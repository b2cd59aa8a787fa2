"""The purchase forecast against published figures, brute force and its own laws."""

from __future__ import annotations

import datetime as dt
from math import lgamma, log

import numpy as np
import pytest

from acqlens.operators import purchase_forecast as pf

from . import builders as b


def test_forecast_gives_the_published_example():
    # Parameters and customer of the model's original article (weeks).
    params = np.array([0.243, 4.414, 0.793, 2.426])
    one = lambda v: np.array([float(v)])
    p_alive, expected = pf.forecast(params, one(2), one(30.43), one(38.86), 39)
    assert expected[0] == pytest.approx(1.226, abs=0.002)
    assert p_alive[0] == pytest.approx(0.7266, abs=0.001)


def _plain_likelihood(params, histories):
    r, alpha, a, b_ = params
    total = 0.0
    for x, recency, age, n in histories:
        beta = lgamma(a + b_) + lgamma(b_ + x) - lgamma(b_) - lgamma(a + b_ + x)
        rate = lgamma(r + x) - lgamma(r) + r * log(alpha)
        inside = (alpha + age) ** -(r + x) + (a / (b_ + x - 1) * (alpha + recency) ** -(r + x) if x else 0)
        total += n * (beta + rate + log(inside))
    return total


def test_fit_finds_the_greatest_likelihood(spark):
    rng = np.random.default_rng(5)  # made-up customers
    rows = []
    for _ in range(3000):
        rate, drop, age = rng.gamma(0.8, 1 / 60), rng.beta(1.5, 4), int(rng.integers(100, 900))
        x, at, last = 0, rng.exponential(1 / rate), 0.0
        while at < age:
            x, last = x + 1, at
            if rng.random() < drop:
                break
            at += rng.exponential(1 / rate)
        rows.append((x, int(last), age, 1))
    params = pf.fit(spark.createDataFrame(rows, "x long, recency int, age int, customers long"))
    best = _plain_likelihood(params, rows)
    for i in range(4):
        for factor in (0.98, 1.02):
            other = params.copy()
            other[i] *= factor
            assert _plain_likelihood(other, rows) < best
    assert params[0] == pytest.approx(0.8, rel=0.25)


def test_forecast_of_every_buyer(spark):
    days = lambda n: str(dt.date(2024, 1, 1) + dt.timedelta(days=n))
    customers = b.customers(spark, [(i, "2024-01-01", 4, 1, "organic", None, None) for i in (1, 1, 2, 3, 4, 5, 6)])
    placed = [(1, 0, 10), (1, 0, 20), (1, 200, 30), (2, 0, 5), (2, 90, 5), (3, 30, 8), (4, 300, 9), (9, 400, 7), (None, 1, 1)]
    rows = [(n, who, days(day), money, 1, 0, 4) for n, (who, day, money) in enumerate(placed)]
    rows.append((99, 5, days(3), 50, 1, 1, 4))  # an exchange is no purchase
    got = {r.customer_id: r for r in pf.customer_purchase_forecast(customers, b.orders(spark, rows)).collect()}
    assert {i: r.purchases for i, r in got.items()} == {1: 2, 2: 2, 3: 1, 4: 1}
    assert got[3].p_alive == got[4].p_alive == 1
    assert got[1].p_alive >= got[2].p_alive
    assert got[1].expected_revenue == pytest.approx(got[1].expected_purchases * 30)
    assert pf.customer_purchase_forecast(customers, b.orders(spark, rows[-1:])).count() == 0


def test_fit_passes_run_no_more_tasks_than_cores(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pf, "fit", lambda histories: seen.append(histories.rdd.getNumPartitions()) or np.array([1.0, 50.0, 1.0, 3.0]))
    orders = b.orders(spark, [(i, i % 7, f"2024-01-{1 + i % 28:02d}", 10, 4, 0, 1) for i in range(100)])
    customers = b.customers(spark, [(i, "2024-01-01", 1, 1, "direct_mail", None, None) for i in range(7)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism)
    try:
        assert pf.customer_purchase_forecast(customers, orders).count() == 7
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen == [spark.sparkContext.defaultParallelism]
