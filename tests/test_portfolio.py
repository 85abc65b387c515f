import datetime as dt

from pyspark.sql import functions as F

from tickflow.operators.portfolio import value_history


def test_more_trades_make_more_tasks_not_larger_ones(spark):
    trades = spark.range(4000).select(
        (F.col("id") % 400).alias("customer_id"),
        F.make_date(F.lit(2024), (F.col("id") % 12 + 1).cast("int"), F.lit(5)).alias("timestamp"),
        F.lit("AAA").alias("stock_ticker"),
        F.lit("BUY").alias("transaction_type"),
        F.lit(2).cast("long").alias("quantity"),
    )
    prices = spark.createDataFrame([(dt.date(2024, 1, 2), "AAA", 1.5)], "date date, stock_ticker string, stock_price double")
    history = value_history(trades, prices, ["AAA"], rows_per_task=100)
    customers = history.groupBy(F.spark_partition_id()).agg(F.countDistinct("customer_id").alias("n")).collect()
    assert sum(r.n for r in customers) == 400 and max(r.n for r in customers) <= 40
    december = history.where("month_end = '2024-12-31'").agg(F.count("*"), F.sum("long_value")).first()
    assert tuple(december) == (400, 4000 * 2 * 1.5)
