"""Customer counts from stored sketches, against exact counts of made-up trades."""

import datetime as dt
import random

import pytest

from tickflow.operators import reach
from tickflow.schemas import RAW_TABLES

START = dt.date(2023, 1, 15)


@pytest.fixture(scope="module")
def rows():
    """A stock with many customers, one that is no longer traded, and rows that lack a key."""
    rng = random.Random(5)
    busy = [("STK001", START + dt.timedelta(rng.randrange(500)), rng.randrange(9000)) for _ in range(20000)]
    old = [("STK002", START + dt.timedelta(k), k % 3) for k in range(10)]
    return busy + busy[:500] + old + [(None, START, 1), ("STK001", START, None)]


@pytest.fixture(scope="module")
def sketches(spark, rows):
    trades = [(k, day, customer, ticker, "BUY", 1, 1.0, 1.0) for k, (ticker, day, customer) in enumerate(rows)]
    return reach.customers_by_day(spark.createDataFrame(trades, RAW_TABLES["trades"])).cache()


def exact(rows, ticker, start, end):
    return len({c for t, day, c in rows if t == ticker and c is not None and start <= day <= end})


def test_any_range_of_days(rows, sketches):
    for first, days in [(0, 0), (3, 40), (0, 499)]:
        start = START + dt.timedelta(first)
        end = start + dt.timedelta(days)
        found = dict(map(tuple, reach.customers_between(sketches, start, end).collect()))
        for ticker in ("STK001", "STK002"):
            assert found.get(ticker, 0) == pytest.approx(exact(rows, ticker, start, end), rel=0.06)


def test_trailing_months(rows, sketches):
    found = {(r.stock_ticker, r.month): r for r in reach.trailing_customers(sketches).collect()}
    last = max(day for _, day, _ in rows).replace(day=1)
    assert max(month for _, month in found) == last
    assert len([t for t, _ in found if t == "STK002"]) == 12
    for (ticker, month), r in found.items():
        end = (month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
        for n in reach.TRAILING_MONTHS:
            number = month.year * 12 + month.month - n
            start = dt.date(number // 12, number % 12 + 1, 1)
            assert r[f"customers_{n}m"] == pytest.approx(exact(rows, ticker, start, end), rel=0.06)


def test_no_trades(spark):
    sketches = reach.customers_by_day(spark.createDataFrame([], RAW_TABLES["trades"]))
    assert reach.trailing_customers(sketches).count() == 0
    assert reach.customers_between(sketches, START, START).count() == 0
