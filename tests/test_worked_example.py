"""A ten-order warehouse whose results are worked out by hand from the definitions.

All customers, orders, drops and spend below are made up for the test.
"""

from __future__ import annotations

import pytest
from acqlens.operators import quality as qa

from . import builders as B


@pytest.fixture(scope="module")
def wh(spark):
    months = B.months(spark, "2024-01", 3)
    channels = B.channels(spark)
    customers = B.customers(
        spark,
        [
            (1, "2024-01-05", 1, 1, "direct_mail", None, "direct_mail_2024_01"),  # rebuyer
            (2, "2024-01-20", 1, 1, "direct_mail", None, "direct_mail_2024_01"),  # exchange only
            (3, "2024-01-25", 1, 1, "direct_mail", None, "direct_mail_2024_01"),  # no orders
            (4, "2024-01-10", 2, 1, "paid_social", "buyer_file", "meta_buyer_file_2024_01"),
            (5, "2024-03-01", 2, 3, "paid_social", "acquisition", "meta_acquisition_2024_03"),
            (6, "2024-03-02", 1, 3, "direct_mail", None, "direct_mail_2024_03"),
        ],
    )
    orders = B.orders(
        spark,
        [
            (1, 1, "2024-01-05", 100, 40, 0, 1),
            (2, 1, "2024-03-17", 50, 20, 0, 4),  # day 45 of the drop
            (3, 2, "2024-01-20", 30, 20, 1, 1),  # exchange
            (4, 4, "2024-01-10", 80, 30, 0, 2),
            (5, 4, "2024-03-18", 120, 60, 0, 4),  # day 46
            (6, 5, "2024-03-01", 60, 25, 0, 2),
            (7, 5, "2024-03-01", 40, 15, 0, 2),  # same day
            (8, 6, "2024-03-02", 70, 35, 0, 1),
            (9, 90001, "2024-02-01", 55, 25, 0, 4),  # day 0, exempt orphan
            (10, 77, "2024-02-10", 10, 5, 0, 9),  # orphan, unknown channel
        ],
    )
    assignments = B.assignments(
        spark,
        [
            ("d1", "2024-02-01", "buyer_file", 1, 1),
            ("d1", "2024-02-01", "buyer_file", 2, 1),
            ("d1", "2024-02-01", "buyer_file", 4, 0),
            ("d2", "2024-02-01", "prospect", 90001, 0),
            ("d2", "2024-02-01", "prospect", 90002, 0),
        ],
    )
    meta = B.meta_spend(
        spark,
        [("2024-01-03", "buyer_file", "meta_buyer_file_2024_01", 50, 3), ("2024-01-04", "buyer_file", None, 30, 2)],
    )
    cms = B.monthly_spend(
        spark,
        [(1, 1, 300), (1, 2, 50), (1, 4, 0), (2, 1, 100)],
        channel_names={1: ("Direct Mail", "direct_mail"), 2: ("Paid Social", "paid_social"), 4: ("Organic", "organic")},
    )
    return dict(months=months, channels=channels, customers=customers, orders=orders, assignments=assignments, meta=meta, cms=cms)


def test_data_quality_report(wh):
    got = dict(
        B.rows_of(qa.data_quality_report(wh["customers"], wh["orders"], wh["channels"], wh["months"], prospect_id_floor=90000))
    )
    assert got == {
        "duplicate_customers": 0.0,
        "orphan_orders": 1.0,
        "size_exchange_order_share_pct": 10.0,
        "customers_missing_channel_dim": 0.0,
        "orders_missing_channel_dim": 1.0,
        "customers_missing_month_dim": 0.0,
    }
