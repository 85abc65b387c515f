"""How many different customers trade a stock, over any range of days, from sketches that are stored once a day.

Distinct counts of days can't be added up, as a customer may trade on several of them. Sketches can: the union of the
sketches of some days is the sketch of all their customers, so no question about a range reads the trades again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has two to this power cells of at most a byte. Two in three estimates are within 1.6 % of the true number.
CELLS_LOG2 = 12

#: Lengths in months of the ranges in the trailing report, longest last.
TRAILING_MONTHS = (1, 3, 12)


def customers_by_day(trades: DataFrame) -> DataFrame:
    """A sketch ``customers`` for each ``stock_ticker`` and ``timestamp`` day; trades that lack any of these don't count.

    Each task makes sketches of its own rows first, so a busy stock or customer sends no more than others.
    """
    counted = trades.dropna(subset=["stock_ticker", "timestamp", "customer_id"])
    return counted.groupBy("stock_ticker", "timestamp").agg(F.hll_sketch_agg("customer_id", CELLS_LOG2).alias("customers"))


def customers_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated number of different ``customers`` of each stock from ``start`` to ``end``, both included.

    Stocks without a trade in that time have no row.
    """
    within = sketches.where(F.col("timestamp").between(F.lit(start), F.lit(end)))
    return within.groupBy("stock_ticker").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def trailing_customers(sketches: DataFrame) -> DataFrame:
    """Estimated customers of each stock in the last 1, 3 and 12 months, for each ``month`` up to the last one traded in.

    A stock has a row for each month in whose last 12 months it was traded; shorter ranges may then have 0 customers.
    """
    month = F.trunc("timestamp", "month")
    monthly = sketches.groupBy("stock_ticker", month.alias("traded")).agg(F.hll_union_agg("customers").alias("customers"))
    last = sketches.agg(F.max(month)).first()[0]
    age = F.explode(F.sequence(F.lit(0), F.lit(TRAILING_MONTHS[-1] - 1))).alias("age")
    counted = monthly.select("*", age).withColumn("month", F.add_months("traded", F.col("age"))).where(F.col("month") <= F.lit(last))
    estimates = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))), F.lit(0)).alias(f"customers_{n}m")
        for n in TRAILING_MONTHS
    ]
    return counted.groupBy("stock_ticker", "month").agg(*estimates)
