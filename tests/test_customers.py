"""Brands in one order, and the chance of another purchase, against hand-worked and brute-force results."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from adfold.plans import baskets, likely_buyers

BOUGHT = "order_id long, customer_id long, order_date date, total_amount decimal(18,2)"
RETURNED = "refund_id long, customer_id long, refund_date date, refund_amount decimal(18,2)"


def test_pairs_of_brands(spark):
    orders = {1: "ab", 2: "aabb", 3: "abc", 4: "a", 5: "cZ", 6: "d", None: "ab"}
    rows = [(order, brand) for order, brands in orders.items() for brand in [*brands, None]]
    lines = spark.createDataFrame(rows, "order_id long, brand_name string")
    got = {(r.brand_a, r.brand_b): tuple(r)[2:] for r in baskets.brands_bought_together(lines).collect()}
    assert got == {("a", "b"): (3, 4, 3, 3 / 4, 1.0, 3 * 6 / 12), ("a", "c"): (1, 4, 2, 1 / 4, 1 / 2, 6 / 8),
                   ("b", "c"): (1, 3, 2, 1 / 3, 1 / 2, 1.0), ("Z", "c"): (1, 1, 2, 1.0, 1 / 2, 3.0)}
    assert baskets.brands_bought_together(lines.limit(0)).count() == 0


def test_repeated_lines_change_no_pair(spark, table_set):
    lines = spark.read.parquet(f"{table_set}/order_lines.parquet")
    once, twice = (sorted(map(tuple, baskets.brands_bought_together(df).collect())) for df in (lines, lines.union(lines)))
    assert once == twice and len(once) > 100


def shop(spark, factor=1):
    """Made-up customers who buy at random, some more often than others."""
    rng = np.random.default_rng(5)
    start = dt.date(2023, 6, 1)
    bought = [(i, int(c), start + dt.timedelta(days=int(d)), Decimal(int(a)) * factor)
              for i, (c, d, a) in enumerate(zip((rng.random(900) ** 2 * 150).astype(int), rng.integers(0, 620, 900), rng.integers(1, 90, 900)))]
    returned = [(i, int(c), start + dt.timedelta(days=int(d)), Decimal(int(a)) * factor)
                for i, (c, d, a) in enumerate(zip(rng.integers(0, 170, 80), rng.integers(0, 620, 80), rng.integers(1, 40, 80)))]
    bought += [(1000, None, start, Decimal(5)), (1001, 3, None, Decimal(5)), (1002, 4, start, None)]
    return bought, returned


def by_hand(bought, returned, today):
    """The same model in numpy, fitted by plain gradient descent."""
    def measures(day):
        out = {}
        for c in {r[1] for r in bought if r[1] is not None and r[2] and r[2] < day}:
            days = [r[2] for r in bought if r[1] == c and r[2] and r[2] < day]
            net = sum(r[3] or 0 for r in bought if r[1] == c and r[2] and r[2] < day) - sum(r[3] or 0 for r in returned if r[1] == c and r[2] < day)
            out[c] = ((day - max(days)).days, len(days), net)
        return out

    then = today - dt.timedelta(days=90)
    known, now = measures(then), measures(today)
    x = np.array([[float(v) for v in known[c]] for c in known])
    y = np.array([any(r[1] == c and r[2] and then <= r[2] < today for r in bought) for c in known], dtype=float)
    mean, spread = x.mean(0), x.std(0)
    z, a, w = (x - mean) / spread, 0.0, np.zeros(3)
    for _ in range(20000):
        error = 1 / (1 + np.exp(-(a + z @ w))) - y
        a, w = a - error.mean(), w - (z.T @ error / len(y) + 0.01 * w)
    return {c: (*v, 1 / (1 + np.exp(-(a + (np.array([float(m) for m in v]) - mean) / spread @ w)))) for c, v in now.items()}


def test_chances_equal_a_plain_fit(spark):
    today = dt.date(2025, 1, 1)
    bought, returned = shop(spark)
    got = {r[0]: tuple(r)[1:] for r in likely_buyers.likely_buyers(
        spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(returned, RETURNED), today).collect()}
    want = by_hand(bought, returned, today)
    assert got.keys() == want.keys() and len(got) > 100
    for customer, values in want.items():
        assert got[customer][:3] == values[:3]
        assert got[customer][3] == pytest.approx(values[3], abs=1e-9)


def test_the_currency_changes_no_chance(spark):
    plain, scaled = ({r.customer_id: r.probability for r in likely_buyers.likely_buyers(
        *(spark.createDataFrame(rows, schema) for rows, schema in zip(shop(spark, factor), (BOUGHT, RETURNED)))).collect()} for factor in (1, 100))
    assert plain == pytest.approx(scaled, abs=1e-9)


def test_nothing_to_learn_from(spark):
    early, late, today = dt.date(2024, 5, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1)

    def chances(*days):
        bought = spark.createDataFrame([(i, c, d, Decimal(1)) for i, (c, d) in enumerate(days)], BOUGHT)
        return {r.customer_id: r.probability for r in likely_buyers.likely_buyers(bought, spark.createDataFrame([], RETURNED), today).collect()}

    assert chances((1, late), (2, late)) == {1: None, 2: None}
    assert chances((1, early), (2, late)) == {1: 0.0, 2: 0.0}
    assert chances((1, early), (1, late), (2, late)) == {1: 1.0, 2: 1.0}
    assert chances((1, early), (1, late), (2, early)) == {1: pytest.approx(0.5), 2: pytest.approx(0.5)}  # measures don't vary
    assert chances() == {}
