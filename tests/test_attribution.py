"""Hand-worked results of mail economics, attribution, forecasts and table cleaning (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from acqlens.operators import attribution, lifecycle
from acqlens.sources import schemas as S

from . import builders as b


def test_matchback_prefers_the_latest_drop_then_the_first_id(spark):
    rows = [("a", "2024-01-01", "x", 1, 1), ("c", "2024-01-10", "x", 1, 1), ("b", "2024-01-10", "x", 1, 1), ("z", "2024-01-11", "x", 1, 0)]
    orders = [(1, 1, "2024-01-09", 10, 1, 0, 2), (2, 1, "2024-02-24", 20, 1, 0, None), (3, 1, "2024-02-25", 40, 1, 0, 2), (4, None, "2024-01-12", 5, 1, 0, 2)]
    got = attribution.mail_matchback(b.assignments(spark, [*rows, rows[0]]), b.orders(spark, orders))
    assert b.rows_of(got, "drop_id", "order_channel_id", "orders", "customers", "revenue") == [("a", 2, 1, 1, 10.0), ("b", None, 1, 1, 20.0)]


def test_attribution_counts_exactly_the_week_before(spark):
    goal = dt.datetime(2024, 3, 8, 12)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    sessions = [(1, goal - week - tick, 1, 1), (1, goal - week, 2, 2), (1, goal - tick, 4, 4), (1, goal - tick, 3, 1), (1, goal, 5, 1), (1, goal - tick, 9, 77)]
    sessions = spark.createDataFrame(sessions, "user_id long, ts timestamp_ntz, session_id long, channel_id long")
    goals = spark.createDataFrame([(1, goal), (2, goal)], "user_id long, ts timestamp_ntz")
    got = {r[0]: r[2:] for r in b.rows_of(attribution.multi_touch_attribution(sessions, goals, b.channels(spark)))}
    assert {k: v[:2] for k, v in got.items()} == {1: (0, 0), 2: (1, 0), 4: (0, 1)}
    assert [got[c][2] for c in (1, 2, 4)] == pytest.approx([1 / 3] * 3)


def test_forecast_uses_the_growth_of_older_cohorts(spark):
    people = b.customers(spark, [(1, "2024-01-01", 4, 1, "o", None, None), (2, "2024-02-01", 4, 2, "o", None, None), (3, "2024-03-01", 4, 3, "o", None, None)])
    orders = b.orders(spark, [(1, 1, "2024-01-01", 10, 1, 0, 4), (2, 1, "2024-02-01", 10, 1, 0, 4), (3, 1, "2024-03-01", 10, 1, 0, 4), (4, 2, "2024-02-01", 30, 1, 0, 4), (5, 3, "2024-03-01", 8, 1, 0, 4)])
    forecast = lambda horizon: b.rows_of(lifecycle.cohort_ltv_forecast(b.months(spark), b.channels(spark), people, orders, horizon), "observed_months", "observed_ltv", "forecast_ltv")
    # Growth from age 0 to 1: (20 + 30) / (10 + 30); from 1 to 2: 30 / 20.
    assert forecast(2) == [(2, 30.0, 30.0), (1, 30.0, 45.0), (0, 8.0, pytest.approx(8 * 1.25 * 1.5))]
    assert [r[2] for r in forecast(3)] == [None] * 3
