"""Portfolio values over time from trades and daily prices.

Trades are first summed per customer, ticker and month, so all later steps work on holdings, not on trades: a customer
with a third of all trades has few more of them than any other. More trades make more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.star import broadcast_if_bounded
from tickflow.schemas import TICKERS

ROWS_PER_TASK = 200_000  # trades, or monthly changes of holdings, that one task sorts or sums


def month_number(date: str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def carried_on(df: DataFrame, keys: list[str], last: int | None) -> DataFrame:
    """Rows with a ``month`` repeated for each following month up to the key's next row, or up to ``last``."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month")) - 1
    until = F.least(F.coalesce(following, F.lit(last)), F.lit(last))
    reaching = df.withColumn("__until", until).where(F.col("month") <= F.col("__until"))
    return reaching.withColumn("month", F.explode(F.sequence("month", "__until"))).drop("__until")


def monthly_changes(counted: DataFrame, tasks: int) -> DataFrame:
    """``change`` summed per customer, ticker and month, in ``tasks`` tasks by customer.

    Trades of one customer, ticker and month that were read by different tasks are summed apart and keep a row each, so
    however many there are, no task gets them all.
    """
    keys = ["customer_id", "stock_ticker", "month", "__read_by"]
    dealt = counted.withColumn("__read_by", F.spark_partition_id()).repartition(tasks, *keys)
    changes = dealt.groupBy(*keys).agg(F.sum("change").alias("change")).drop("__read_by")
    return changes.repartition(tasks, "customer_id")


def value_history(
    trades: DataFrame, prices_long: DataFrame, tickers: list[str] = TICKERS, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """One row per customer and month, from the customer's first trade to the last month of ``trades``.

    A holding is what was bought less what was sold up to the month's end; its price is the ticker's latest one up to
    then (the highest, if a day repeats). Trades without customer, quantity or day, with another ticker or another
    type than BUY and SELL don't count. Holdings without a price are counted and add no value.
    """
    last, rows = trades.agg(F.max(month_number("timestamp")), F.count("*")).first()
    tasks = max(trades.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    bought = F.when(F.col("transaction_type") == "BUY", F.col("quantity"))
    signed = bought.when(F.col("transaction_type") == "SELL", -F.col("quantity"))
    counted = trades.select("customer_id", "stock_ticker", month_number("timestamp").alias("month"), signed.alias("change"))
    changes = monthly_changes(counted.where(F.col("stock_ticker").isin(tickers)).dropna(), tasks)
    so_far = Window.partitionBy("customer_id", "stock_ticker").orderBy("month")
    held = changes.withColumn("held", F.sum("change").over(so_far)).drop("change")
    held = carried_on(held, ["customer_id", "stock_ticker"], last)

    latest = prices_long.groupBy("stock_ticker", month_number("date").alias("month")).agg(
        F.max(F.struct("date", "stock_price"))["stock_price"].alias("price")
    )
    latest = broadcast_if_bounded(carried_on(latest, ["stock_ticker"], last))
    is_open, value = F.col("held") != 0, F.col("held") * F.col("price")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return (
        held.join(latest, ["stock_ticker", "month"], "left")
        .groupBy("customer_id", "month")
        .agg(
            F.count_if(is_open).alias("open_positions"),
            F.count_if(is_open & F.col("price").isNull()).alias("unpriced_positions"),
            F.coalesce(F.sum(F.when(F.col("held") > 0, value)), F.lit(0.0)).alias("long_value"),
            F.coalesce(F.sum(F.when(F.col("held") < 0, value)), F.lit(0.0)).alias("short_value"),
        )
        .withColumn("month", F.last_day(first_day))
        .withColumnRenamed("month", "month_end")
    )
