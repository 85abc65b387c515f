"""Composable operators: the join steps, CSV readers and writers, saved lookups, the SQL batch."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickflow.operators import encoding, star
from tickflow.sources import sinks


def test_join_steps_keep_unmatched_rows_and_multiply_repeated_keys(spark):
    trades = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), 7, "STK001", "BUY", 10, 1.0, 5.0), (2, dt.date(2024, 1, 3), None, "X", "SELL", 3, None, None)],
        "transaction_id long, timestamp date, customer_id long, stock_ticker string, transaction_type string, "
        "quantity long, average_trade_size double, cumulative_portfolio_value double",
    )
    customers = spark.createDataFrame([(1, 7, "Retail", 1.0), (2, 7, "Institutional", 2.0)],
                                      "customer_key long, customer_id long, account_type string, avg_trade_size_baseline double")
    prices = spark.createDataFrame([(dt.date(2024, 1, 2),) + (2.5,) * 20], "date date, " + ", ".join(
        f"STK{i:03d} double" for i in range(1, 21)))
    out = star.trade_amount(star.join_price(star.join_customer(star.project_trades(trades), customers),
                                            star.unpivot_prices(prices)))
    rows = sorted(out.collect(), key=lambda r: (r.transaction_id, r.customer_account_type or ""))
    assert [(r.transaction_id, r.customer_account_type) for r in rows] == [(1, "Institutional"), (1, "Retail"), (2, None)]
    assert rows[0].total_trade_amount == 25.0 and rows[2].stock_price is None and rows[2].total_trade_amount is None
    assert "cumulative_portfolio_value" not in out.columns


def test_csv_round_trip_projection_and_export(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id long, name string, x double")
    written = sinks.export_csv(df, os.path.join(folder, "out"))
    back = sinks.read_csv_projected(spark, written, ["id", "x"], as_text=["id"])
    assert back.dtypes == [("id", "string"), ("x", "double")]
    assert sorted(r.id for r in back.collect()) == ["1", "2"]
    assert sinks.export_csv(df.where("id > 5"), os.path.join(folder, "empty")) is None
    stamped = sinks.export_csv(df, os.path.join(folder, "answer"), stamp=True)
    assert os.path.basename(stamped).startswith("answer_") and os.path.isdir(stamped)


def test_vocabularies_from_stored_lookups(spark):
    labels = spark.createDataFrame(
        [("stock_ticker", "STK002", 1), ("stock_ticker", "STK001", 0), ("day_name", "Monday", 0), ("is_weekend", "True", 1)],
        "column_name string, original_value string, encoded_value int",
    )
    one_hot = spark.createDataFrame(
        [("transaction_type", "transaction_type_BUY,transaction_type_SELL"), ("stock_industry", "stock_industry_Oil & Gas")],
        "original_column string, new_columns string",
    )
    got_labels, got_one_hot = encoding.vocabularies_from_lookups(labels, one_hot)
    assert got_labels == {"day_name": ["Monday"], "stock_ticker": ["STK001", "STK002"]}
    assert got_one_hot == {"transaction_type": ["BUY", "SELL"], "stock_industry": ["Oil & Gas"]}


def test_date_bounds_are_read_whole(spark):
    from tickflow.operators.dashboard import filter_trades

    df = spark.createDataFrame([("a",)], "stock_ticker string").selectExpr("*", "date'2024-01-01' AS timestamp")
    assert filter_trades(df, start="2024-01-01", end="2024-01-01T23:00:00").count() == 1
    with pytest.raises(ValueError):
        filter_trades(df, start="2024-01-0199 garbage")


def test_dashboard_filters(spark):
    from tickflow.operators.dashboard import filter_trades

    df = spark.createDataFrame(
        [("STK001", "Energy", "Retail", "2024-01-01"), ("STK005", None, "Retail", "2024-03-31 10:00:00"),
         ("STK001", "Energy", "Institutional", "2024-02-01"), (None, "Energy", "Retail", "2024-02-01"),
         ("STK001", "Energy", "Retail", "not a date"), ("STK001", "Energy", "Retail", "2024-04-01")],
        "stock_ticker string, stock_sector string, customer_account_type string, timestamp string",
    )
    got = filter_trades(df, ["STK001", "STK005"], [], ["Retail"], "2024-01-01", "2024-03-31").collect()
    assert sorted(r.timestamp for r in got) == ["2024-01-01", "2024-03-31 10:00:00"]
    one_day = filter_trades(df, start="2024-02-01").count()
    assert one_day == 2
    assert filter_trades(df).count() == 6


def test_scalar_helpers(spark):
    from tickflow.functions.columns import day_type, size_tier, truthy, weekday_from_code

    df = spark.createDataFrame([("1", 1000.0), ("TRUE", 1001.0), ("x", 5000.0), ("0", 5001.0), (None, None)],
                               "flag string, q double")
    rows = df.select(truthy("flag").alias("t"), day_type("flag").alias("d"), size_tier("q").alias("s"),
                     weekday_from_code("flag").alias("w")).collect()
    assert [r.t for r in rows] == [True, True, False, False, False]
    assert [r.d for r in rows] == ["Holiday", "Holiday", "Regular Day", "Regular Day", "Regular Day"]
    assert [r.s for r in rows] == ["Low", "Medium", "Medium", "High", "Low"]
    assert [r.w for r in rows] == ["Tuesday", None, None, "Monday", None]


def test_salted_customer_join_equals_plain_join(spark):
    # A made-up customer 1 holds most trades, so it is salted.
    trades = spark.createDataFrame(
        [(i, dt.date(2024, 1, 2), 1 if i % 4 else (i % 7) + 2, "STK001", "BUY", float(i), 1.0) for i in range(400)]
        + [(999, dt.date(2024, 1, 2), None, "STK001", "BUY", 1.0, 1.0)] * 3,
        "transaction_id long, timestamp date, customer_id long, stock_ticker string, transaction_type string, "
        "quantity double, average_trade_size double",
    )
    customers = spark.createDataFrame(
        [(1, "Retail"), (1, "Institutional"), (2, "Retail"), (3, None)], "customer_id long, account_type string"
    )
    hot = star.hot_keys(trades, "customer_id", share=0.5)
    assert hot == [1]
    plain = star.join_customer(trades, customers)
    salted = star.join_customer(trades, customers, hot=hot, salts=8)
    assert salted.columns == plain.columns
    assert salted.count() == plain.count() == 300 * 2 + 100 + 3
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_indicator_names_survive_a_write(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("Oil & Gas",), (None,)], "stock_industry string")
    one_hot = {"stock_industry": ["Asset Management", "Oil & Gas"]}
    encoded = df.select(*[
        F.coalesce(F.col("stock_industry") == v, F.lit(False)).alias(encoding.indicator_name("stock_industry", v))
        for v in one_hot["stock_industry"]
    ])
    encoded.write.mode("overwrite").parquet(folder + "/t")
    back = spark.read.parquet(folder + "/t")
    assert back.columns == ["stock_industry_Asset_Management", "stock_industry_Oil_and_Gas"]
    assert sorted(tuple(r) for r in back.collect()) == [(False, False), (False, True)]
