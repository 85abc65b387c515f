"""Jobs about single trades, on small made-up rows where a key is spread over many tasks or a batch is applied twice."""

import datetime as dt
import decimal
import random

import pytest

from tickflow.operators import corrections, ledger, repair, risk, scans
from tickflow.plans import trade_jobs
from tickflow.schemas import RAW_TABLES

DAY = dt.date(2024, 1, 1)


def trade(key, day, customer=1, ticker="STK001", kind="BUY", quantity=10):
    return key, DAY + dt.timedelta(day), customer, ticker, kind, quantity, 1.0, 2.0


def table(spark, rows):
    return spark.createDataFrame(rows, RAW_TABLES["trades"])


def test_one_busy_customer_is_spread_over_tasks(spark, fresh_warehouse):
    """Nearly all rows belong to one position, and some share their place."""
    rng = random.Random(3)
    rows = [trade(rng.randrange(900), rng.randrange(30), 1 + (i % 50 == 0), kind=rng.choice(["BUY", "SELL"]), quantity=i) for i in range(1500)]
    trades = table(spark, rows).repartition(5)
    ranged = scans._in_ranges(trades, ledger.POSITION, ledger.IN_TIME)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ledger.running_positions(trades).collect()
        assert scans._in_ranges(trades, ledger.POSITION, ledger.IN_TIME).select(scans._RANGE).distinct().count() > 3
        places = trades.select(*ledger.POSITION, *ledger.IN_TIME).distinct()
        before = scans.previous_row(places, ledger.POSITION, ledger.IN_TIME, ledger.IN_TIME, "before").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranged.count() == len(found) == len(rows)
    signed = [(r[2], (r[1], r[0]), r[5] if r[4] == "BUY" else -r[5]) for r in rows]
    for r in found:
        place = (r.timestamp, r.transaction_id)
        assert r.position_after == sum(q for c, at, q in signed if c == r.customer_id and at <= place)
    for r in before:
        earlier = [at for c, at, _ in signed if c == r.customer_id and at < (r.timestamp, r.transaction_id)]
        assert (tuple(r.before) if r.before else None) == max(earlier, default=None)


def test_gains_without_prices_and_in_two_years(spark, fresh_warehouse):
    rows = [trade(1, 0, quantity=10), trade(2, 5, quantity=5), trade(3, 3, kind="SELL", quantity=12), trade(4, 400, kind="SELL", quantity=9)]
    prices = spark.createDataFrame([("STK001", DAY, 2.0), ("STK001", DAY, 1.0), ("STK001", DAY + dt.timedelta(4), None), ("STK001", DAY + dt.timedelta(6), 5.0)],
                                   "stock_ticker string, date date, stock_price double")
    found = {r.year: tuple(r)[3:] for r in ledger.realized_gains(table(spark, rows), prices).collect()}
    # Ten shares bought and sold at 2; the five bought without a price go to both sales.
    assert found == {2024: (12, 2, 20.0, 20.0), 2025: (3, 3, 0.0, 0.0)}
    assert ledger.realized_gains(table(spark, []), prices).count() == 0


def test_risk_needs_two_dates(spark):
    prices = spark.createDataFrame([("STK001", DAY, 2.0)], "stock_ticker string, date date, stock_price double")
    found = risk.value_at_risk(table(spark, [trade(1, 0), trade(2, 0, 2, kind="SELL"), trade(3, 0, 3, "STK002")]), prices)
    assert sorted(map(tuple, found.collect())) == [(1, 20.0, None, None), (2, 20.0, None, None)]


def test_repair_again_changes_nothing(spark):
    rows = [trade(1, 0, ticker=" stk001\t"), trade(1, 0), trade(2, 0, kind="hold"), trade(3, 0, quantity=0), trade(4, 0, 9), trade(5, 0, ticker=" ")]
    rows += [trade(6, 0), trade(6, 1), trade(7, 0, None, None, None, None)]
    customers = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    stocks = spark.createDataFrame([("STK001",), (None,)], "stock_ticker string")
    judged = repair.with_problem(repair.repair_spellings(table(spark, rows)), customers, stocks)
    problems = sorted((r.transaction_id, r.problem) for r in judged.collect())
    assert problems == [
        (1, None), (2, "unknown_type"), (3, "bad_quantity"), (4, "unknown_customer"), (5, "unknown_ticker"),
        (6, "conflicting_id"), (6, "conflicting_id"), (7, "unknown_customer"),
    ]
    accepted = judged.where("problem IS NULL")
    again = repair.with_problem(repair.repair_spellings(accepted.drop("problem")), customers, stocks)
    assert sorted(again.collect()) == sorted(accepted.collect())


@pytest.fixture
def corrected(spark, tmp_path):
    """Three months of trades, of which February is corrected, and a new trade in April."""
    stored = [trade(i, i, i % 3, None if i % 7 == 0 else "STK001") for i in range(80)] + [trade(40, 40)]
    batch = table(spark, [trade(40, 41, quantity=99), trade(100, 95), trade(100, 95)])
    cancelled = spark.createDataFrame([(45,), (999,)], "transaction_id bigint")
    path = str(tmp_path / "table")
    trade_jobs.store_trade_table(table(spark, stored), path)
    return path, batch, cancelled


def test_corrections_touch_only_their_months(spark, corrected):
    path, batch, cancelled = corrected
    before = corrections._folders(spark, f"{path}/trades")
    earlier = corrections.read_trades(spark, f"{path}/trades")
    first = sorted(trade_jobs.correct_trade_table(spark, path, batch, cancelled).collect(), key=str)
    after = corrections._folders(spark, f"{path}/trades")
    assert {m for m in after if after[m] != before.get(m)} == {"2024-02", "2024-04"} and set(before) <= set(after)
    assert earlier.count() == 81  # a reader of the earlier snapshot keeps its rows
    now = corrections.read_trades(spark, f"{path}/trades")
    assert now.count() == 81 - 3 + 3
    assert first == sorted(corrections.daily_totals(now).collect(), key=str)
    assert first == sorted(trade_jobs.correct_trade_table(spark, path, batch, cancelled).collect(), key=str)


def test_month_without_trades_left(spark, tmp_path):
    path = str(tmp_path / "table")
    trade_jobs.store_trade_table(table(spark, [trade(1, 0), trade(2, 40)]), path)
    gone = spark.createDataFrame([(1,)], "transaction_id bigint")
    assert [r.trades for r in trade_jobs.correct_trade_table(spark, path, table(spark, []), gone).collect()] == [1]
    assert set(corrections._folders(spark, f"{path}/trades")) == {"2024-02"}


def test_prices_that_move_together(spark):
    """Made-up prices: B moves as A does, C against it with a day missing, and D never moves."""
    a = [10.0, 11.0, 9.9, 12.0, 12.0]
    c = [10.0, 9.0, None, 8.0, 8.5]
    columns = {"A": a, "B": [2 * x for x in a], "C": c, "D": [5.0] * 5}
    rows = [(DAY + dt.timedelta(k), t, p) for t, prices in columns.items() for k, p in enumerate(prices)]
    prices = spark.createDataFrame(rows + rows[:3], "date date, stock_ticker string, stock_price double")
    found = {(r.ticker, r.other_ticker): (r.days, r.correlation) for r in risk.comovement(prices, list("ABCD")).collect()}
    assert len(found) == 6 and found["A", "B"] == (4, pytest.approx(1))
    # C has changes on the first and the last day only: down, then up, while A rose and then stood still.
    assert found["A", "C"] == (2, pytest.approx(-1))
    assert found["A", "D"] == (4, None)
    nothing = risk.comovement(prices.limit(0), list("ABCD")).collect()
    assert len(nothing) == 6 and all(r.days == 0 and r.correlation is None for r in nothing)
