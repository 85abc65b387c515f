"""Typed reads: declared schemas are enforced and NaN becomes null on entry."""

import math
import os
import tempfile

import pytest

from tickflow.sources.tables import SchemaMismatch, nan_as_null, read_stored, read_table


def _folder_with(spark, name, df):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_retyped_column_fails_the_read(spark):
    # quantity stored as text instead of bigint
    df = spark.createDataFrame(
        [(1, None, 2, "STK001", "BUY", "10", 1.0, 2.0)],
        "transaction_id long, timestamp date, customer_id long, stock_ticker string, transaction_type string, "
        "quantity string, average_trade_size double, cumulative_portfolio_value double",
    )
    folder = _folder_with(spark, "trades", df)
    with pytest.raises(SchemaMismatch):
        read_stored(spark, folder, "trades")


def test_missing_or_extra_column_fails_the_read(spark):
    df = spark.createDataFrame([(1, "STK001", "x")], "stock_key int, stock_ticker string, extra string")
    folder = _folder_with(spark, "dim_stock", df)
    with pytest.raises(SchemaMismatch):
        read_stored(spark, folder, "dim_stock")


def test_nan_becomes_null_and_nothing_else_changes(spark):
    df = spark.createDataFrame(
        [(1, 2, " retail", float("nan")), (2, 2, "Retail", 3.5), (2, 2, "Retail", 3.5)],
        "customer_key long, customer_id long, account_type string, avg_trade_size_baseline double",
    )
    folder = _folder_with(spark, "dim_customer", df)
    rows = sorted(read_table(spark, folder, "dim_customer").collect(), key=lambda r: r.customer_key)
    assert [r.avg_trade_size_baseline for r in rows] == [None, 3.5, 3.5]
    assert [r.account_type for r in rows] == [" retail", "Retail", "Retail"]
    assert not any(isinstance(v, float) and math.isnan(v) for r in nan_as_null(df).collect() for v in r)
