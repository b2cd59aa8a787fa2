"""Each customer's purchases and revenue over the coming months, by the BG/NBD model.

Customers buy at rates of their own (gamma with shape r and rate alpha) and may
drop out right after any repeat purchase (beta with a and b).  A customer is
described by three numbers: repeat purchases, days from the first purchase to the last,
and days from the first purchase to the end of the observation.  Spark sums the
likelihood over the distinct descriptions for many parameter sets in each pass,
so the fit uses all customers and only one sum per set reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.operators.order_summary import kept_order_days

#: Bounds of the logarithms of the parameters, which matter only where the data leave a parameter open.
LOG_BOUND = 12.0


def _log_rising(start: float, counts: np.ndarray) -> np.ndarray:
    """Logarithm of gamma(start + n) / gamma(start) for each whole number n."""
    values, where = np.unique(counts, return_inverse=True)
    return np.array([lgamma(start + v) - lgamma(start) for v in values.tolist()])[where]


def log_likelihood(params: np.ndarray, x: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Log-likelihood of each customer with ``x`` repeat purchases under ``params`` = (r, alpha, a, b)."""
    r, alpha, a, b = params
    alive = -(r + x) * np.log(alpha + age)
    dropped = np.where(x > 0, np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + recency), -np.inf)
    return _log_rising(r, x) + r * np.log(alpha) + _log_rising(b, x) - _log_rising(a + b, x) + np.logaddexp(alive, dropped)


def forecast(params: np.ndarray, x: np.ndarray, recency: np.ndarray, age: np.ndarray, days: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of being active at ``age``, and expected purchases in the ``days`` after it."""
    r, alpha, a, b = params
    a += 1e-7 * (abs(a - 1) < 1e-7)  # the closed form has a removable gap at a = 1
    log_odds = np.log(a / (b + np.maximum(x, 1) - 1)) + (r + x) * np.log((alpha + age) / (alpha + recency))
    p_alive = np.where(x > 0, np.exp(-np.logaddexp(0, log_odds)), 1.0)
    # Customers of equal number and age share the series below.
    _, first, where = np.unique(x + 1j * age, return_index=True, return_inverse=True)
    remaining = _remaining(np.array([r, alpha, a, b]), x[first], age[first], days)[where]
    return p_alive, p_alive * (a + b + x - 1) / (a - 1) * remaining


def _remaining(params: np.ndarray, x: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
    """One minus Gauss's hypergeometric series, each term already scaled by the factor before it."""
    r, alpha, a, b = params
    z = days / (alpha + age + days)
    term = (1 - z) ** (r + x)
    total, k = term.copy(), 0
    while k < 100 or (np.abs(term) > 1e-13 * np.abs(total)).any():
        term = term * (r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z
        total, k = total + term, k + 1
    return 1 - total


def fit(histories: DataFrame) -> np.ndarray:
    """The parameters (r, alpha, a, b) of greatest likelihood for ``histories`` (x, recency, age, customers)."""

    def totals(points: np.ndarray) -> np.ndarray:
        """Log-likelihood of all customers at each point, a row of logarithms of parameters."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(points))
            for batch in batches:
                x, recency, age, customers = (c.to_numpy().astype(float) for c in batch.columns)
                sums += [customers @ log_likelihood(np.exp(p), x, recency, age) for p in points]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(points)), pa.int32()), pa.array(sums)], ["point", "value"])

        rows = histories.select("x", "recency", "age", "customers").mapInArrow(run, "point int, value double")
        return np.array([value for _, value in sorted(rows.groupBy("point").agg(F.sum("value")).collect())])

    rates = [np.log([r, alpha, a, b]) for r in (0.3, 1, 4) for alpha in (10, 100, 1000) for a in (0.1, 1) for b in (1, 10)]
    values = totals(np.array(rates))
    at, best, h = rates[int(values.argmax())], values.max(), 1e-3
    steps = h * np.eye(4)
    pairs = [(i, j) for i in range(4) for j in range(i)]
    for _ in range(60):
        around = [s * steps[i] for i in range(4) for s in (1, -1)]
        around += [s * steps[i] + t * steps[j] for i, j in pairs for s, t in ((1, 1), (1, -1), (-1, 1), (-1, -1))]
        v = totals(at + np.array([np.zeros(4), *around]))
        up, down, mixed = v[1:9:2], v[2:9:2], v[9:].reshape(-1, 4)
        slope = (up - down) / (2 * h)
        curve = np.diag((up + down - 2 * v[0]) / h**2)
        for (i, j), (pp, pm, mp, mm) in zip(pairs, mixed):
            curve[i, j] = curve[j, i] = (pp - pm - mp + mm) / (4 * h**2)
        # Newton's step, uphill along every axis of the curvature; flat directions move little.
        bend, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(bend), 1e-9 * max(1.0, np.abs(bend).max())))
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-300))
        tried = np.clip(at + np.outer(0.5 ** np.arange(-1, 12), step), -LOG_BOUND, LOG_BOUND)
        values = totals(tried)
        moved = np.abs(tried[values.argmax()] - at).max()
        gain = values.max() - best
        if gain <= 0:
            break
        at, best = tried[int(values.argmax())], values.max()
        # Sums over many customers are rounded, and lesser gains than this are mostly rounding.
        if moved < 1e-6 or gain < 1e-13 * abs(best):
            break
    return np.exp(at)


def customer_purchase_forecast(customers: DataFrame, orders: DataFrame, days: int = 365) -> DataFrame:
    """Expected purchases and revenue of every buyer in the ``days`` after the last purchase of all.

    A purchase is a day with kept orders.  ``expected_revenue`` assumes that
    the revenue per purchase stays as it was.  Customers without a kept order have no row.
    """
    own = customers.select("customer_id").where("customer_id is not null").distinct()
    buyers = (
        kept_order_days(orders)
        .where("order_date is not null")
        .groupBy("customer_id")
        .agg(
            F.count("order_date").alias("purchases"),  # one row a day
            F.min("order_date").alias("first_purchase_date"),
            F.max("order_date").alias("last_purchase_date"),
            F.coalesce(F.sum("kept_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        )
        .join(own, "customer_id", "left_semi")
    )
    spark = customers.sparkSession
    if spark.sparkContext.getCheckpointDir():
        buyers = buyers.checkpoint()  # read three times below
    end = buyers.agg(F.max("last_purchase_date")).first()[0]
    buyers = buyers.select(
        "customer_id",
        "purchases",
        "last_purchase_date",
        "revenue",
        (F.col("purchases") - 1).alias("x"),
        F.date_diff("last_purchase_date", "first_purchase_date").alias("recency"),
        F.date_diff(F.lit(end).cast("date"), "first_purchase_date").alias("age"),
    )
    schema = "customer_id long, purchases long, last_purchase_date date, p_alive double, expected_purchases double, expected_revenue double"
    if end is None:
        return spark.createDataFrame([], schema)
    histories = buyers.groupBy("x", "recency", "age").agg(F.count(F.lit(1)).alias("customers"))
    # The fit passes over them dozens of times, so tasks that do little but start would take most of its time.
    histories = histories.repartition(spark.sparkContext.defaultParallelism, "x", "recency", "age").persist()
    params = fit(histories)
    histories.unpersist()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            revenue, x, recency, age = (batch.column(c).to_numpy().astype(float) for c in ("revenue", "x", "recency", "age"))
            p_alive, expected = forecast(params, x, recency, age, days)
            numbers = [pa.array(v) for v in (p_alive, expected, expected * revenue / (x + 1))]
            names = ["customer_id", "purchases", "last_purchase_date", "p_alive", "expected_purchases", "expected_revenue"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *numbers], names)

    return buyers.mapInArrow(predict, schema)
