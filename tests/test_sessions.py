"""Trading sessions found over several runs of a stream of made-up trades."""

import datetime as dt

import pytest

from tickflow.streaming import sessions

FIRST = dt.date(2024, 3, 1)
TRADES = "transaction_id bigint, customer_id bigint, timestamp date, arrival_ts timestamp, total_trade_amount double"


@pytest.fixture
def feed(spark, fresh_warehouse):
    """Appends trades of (id, customer, day, days until arrival, amount), runs the stream, returns all sessions so far."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    def add(*trades):
        rows = []
        for number, customer, day, delay, amount in trades:
            date = None if day is None else FIRST + dt.timedelta(day)
            arrival = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta((day or 0) + delay)
            rows.append((number, customer, date, arrival, amount))
        spark.createDataFrame(rows, TRADES).coalesce(1).write.mode("append").parquet(f"{fresh_warehouse}/trades")
        stream = spark.readStream.schema(TRADES).parquet(f"{fresh_warehouse}/trades")
        sessions.run_sessions(stream, f"{fresh_warehouse}/out", f"{fresh_warehouse}/checkpoints")
        found = spark.read.schema(sessions.SESSIONS).parquet(f"{fresh_warehouse}/out/finished").collect()
        return sorted((r.customer_id, (r.first_day - FIRST).days, (r.last_day - FIRST).days, r.trades, float(r.total_amount or 0)) for r in found)

    return add


def test_a_session_goes_on_over_runs_until_nobody_can_extend_it(spark, feed, fresh_warehouse):
    assert feed((1, 7, 0, 0, 10.0), (2, 7, 3, 0, 0.5), (3, 8, 0, 0, 1.0)) == []
    # Customer 7 goes on after the longest pause, a redelivery counts once, and a trade of day 1 comes just in time.
    assert feed((4, 7, 6, 0, 2.0), (2, 7, 3, 4, 0.5), (5, 8, 1, 7, float("nan"))) == []
    # A pause of four days begins another session.
    assert feed((6, 7, 10, 0, 4.0)) == []
    assert feed((7, 9, 13, 0, 1.0)) == [(8, 0, 1, 2, 1.0)]
    assert feed((8, 9, 40, 0, 1.0)) == [(7, 0, 6, 3, 12.5), (7, 10, 10, 1, 4.0), (8, 0, 1, 2, 1.0), (9, 13, 13, 1, 1.0)]


def test_late_and_misdated_trades_are_kept_apart(spark, feed, fresh_warehouse):
    rows = [(1, 7, 0, 0, 1.0), (2, 7, 1, 8, 1.0), (3, 7, 900, -880, 1.0), (4, None, 0, 0, 1.0), (5, 7, None, 0, 1.0), (6, 8, 20, 0, 1.0)]
    assert feed(*rows) == [(7, 0, 0, 1, 1.0)]
    late = spark.read.parquet(f"{fresh_warehouse}/out/late").collect()
    assert sorted((r.transaction_id, r.delay) for r in late) == [(2, 8), (3, -880)]
