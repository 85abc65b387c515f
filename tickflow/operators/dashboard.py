"""Dashboard filters and the tables behind its charts.

Filters are predicates Spark pushes down to the scan where it can; metrics
are grouped aggregations whose results hold one row per category. Top-k
tables use a global order with a limit, which Spark runs as a per-partition
top-k followed by a merge of the partial tops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.columns import day_type, size_tier, sum_or_zero
from tickflow.functions.quantiles import grouped_percentiles
from tickflow.schemas import ALL_DAYS


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.strip()).date()
    raise ValueError(f"not a date: {value!r}")


def filter_trades(
    df: DataFrame,
    tickers: list[str] | None = None,
    sectors: list[str] | None = None,
    account_types: list[str] | None = None,
    start=None,
    end=None,
    ticker_col: str = "stock_ticker",
    sector_col: str = "stock_sector",
    account_col: str = "customer_account_type",
    date_col: str = "timestamp",
) -> DataFrame:
    """Rows whose values are in every non-empty list and whose date is within [start, end].

    An empty or missing list, or a column the table does not have, means no
    filter on it; null is in no list. One bound alone selects that day. Bounds
    are parsed up front, and an unparseable bound raises.
    """
    # Plain predicates (a null result drops the row) so Spark can push them to the scan.
    out = df
    for values, column in ((tickers, ticker_col), (sectors, sector_col), (account_types, account_col)):
        if values and column in df.columns:
            out = out.where(F.col(column).isin(list(values)))
    if start is not None or end is not None:
        lo = _as_date(start if start is not None else end)
        hi = _as_date(end if end is not None else start)
        # A date column is compared as it is (so the range reaches the scan); text is parsed
        # leniently and rows whose date cannot be parsed drop out.
        is_date = isinstance(df.schema[date_col].dataType, T.DateType)
        day = F.col(date_col) if is_date else F.to_date(F.col(date_col).try_cast("timestamp"))
        out = out.where((day >= F.lit(lo)) & (day <= F.lit(hi)))
    return out


def amount_by_ticker(df: DataFrame) -> DataFrame:
    """Total trade amount per ticker; null tickers left out, 0 when no amount."""
    return (
        df.where(F.col("stock_ticker").isNotNull())
        .groupBy("stock_ticker")
        .agg(sum_or_zero("total_trade_amount").alias("total_trading_volume"))
        .orderBy("stock_ticker")
    )


def sector_price(df: DataFrame) -> DataFrame:
    """Mean stock price per sector."""
    return df.groupBy("stock_sector").agg(F.avg("stock_price").alias("average_price")).orderBy("stock_sector")


def buy_sell_counts(df: DataFrame) -> DataFrame:
    """Trades per transaction type, most frequent first."""
    return (
        df.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("transaction_type"))
    )


def activity_by_weekday(df: DataFrame) -> DataFrame:
    """Trades per day name, Monday first through Sunday."""
    order = F.array_position(F.array(*[F.lit(d) for d in ALL_DAYS]), F.col("day_name_str"))
    return (
        df.where(F.col("day_name_str").isNotNull())
        .groupBy("day_name_str")
        .agg(F.count(F.lit(1)).alias("total_activity"))
        .orderBy(order, "day_name_str")
    )


def trades_per_customer(df: DataFrame) -> DataFrame:
    """Trades per customer, ordered by customer id as a number."""
    return (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy("customer_id")
    )


def top_customers(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total amount; ties go to the smaller id."""
    return (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_or_zero("total_trade_amount").alias("total_trade_amount"))
        .orderBy(F.desc("total_trade_amount"), F.asc("customer_id"))
        .limit(k)
    )


def sector_price_by_type(df: DataFrame) -> DataFrame:
    """Mean stock price per sector and transaction type."""
    return (
        df.groupBy("stock_sector", "transaction_type")
        .agg(F.avg("stock_price").alias("average_price"))
        .orderBy("stock_sector", "transaction_type")
    )


def holiday_avg_amount(df: DataFrame) -> DataFrame:
    """Mean trade amount on holidays and on regular days."""
    return (
        df.groupBy(day_type("is_holiday").alias("day_type"))
        .agg(F.avg("total_trade_amount").alias("total_trade_amount"))
        .orderBy("day_type")
    )


def holiday_amount_share(df: DataFrame) -> DataFrame:
    """Total trade amount on holidays and regular days, with each label's share of the whole."""
    totals = df.groupBy(day_type("is_holiday").alias("day_type")).agg(
        sum_or_zero("total_trade_amount").alias("total_trade_amount")
    )
    # The window runs over the aggregated result, which has at most two rows.
    whole = F.sum("total_trade_amount").over(Window.partitionBy(F.lit(0)))
    return totals.select(
        "day_type",
        "total_trade_amount",
        F.when(whole != 0, F.col("total_trade_amount") / whole).alias("share"),
    ).orderBy("day_type")


def holiday_sector_amount(df: DataFrame) -> DataFrame:
    """Total trade amount per sector on holidays and on regular days."""
    return (
        df.groupBy("stock_sector", day_type("is_holiday").alias("day_type"))
        .agg(sum_or_zero("total_trade_amount").alias("total_trade_amount"))
        .orderBy("stock_sector", "day_type")
    )


def trade_size_tiers(df: DataFrame) -> DataFrame:
    """Trades per quantity size tier (High, Medium, Low)."""
    return df.groupBy(size_tier("quantity").alias("Tier")).agg(F.count(F.lit(1)).alias("Count")).orderBy("Tier")


def latest_trades(df: DataFrame, k: int = 100, order_cols: list[str] | None = None) -> DataFrame:
    """The ``k`` most recent rows, newest first, with their position and the total row count.

    Recency is timestamp, then transaction id, descending; the remaining
    columns break ties ascending with nulls first, so the result is unique.
    """
    order_cols = order_cols or ["timestamp", "transaction_id"]
    rest = [c for c in df.columns if c not in order_cols]
    ordering = [F.desc_nulls_last(c) for c in order_cols] + [F.asc_nulls_first(c) for c in rest]
    total = df.count()
    top = df.orderBy(*ordering).limit(k)
    # The window numbers the k rows of the top-k result only.
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*ordering)).cast("int").alias("position"),
        F.lit(total).cast("bigint").alias("total_rows"),
        *df.columns,
    ).orderBy("position")


def amount_distribution(df: DataFrame, group_col: str = "customer_account_type", exact: bool = True) -> DataFrame:
    """Box-plot statistics of trade amount per group: min, quartiles, median, max.

    Exact quartiles come from ``grouped_percentiles``, which takes groups of any number and size;
    approximate ones (rank error at most 1/10000) from one aggregation.
    """
    value = F.when(~F.isnan("total_trade_amount"), F.col("total_trade_amount"))
    if not exact:
        q = F.percentile_approx(value, [0.25, 0.5, 0.75], 10000)
        return df.groupBy(group_col).agg(
            F.min(value).alias("min_amount"),
            q[0].alias("q1_amount"),
            q[1].alias("median_amount"),
            q[2].alias("q3_amount"),
            F.max(value).alias("max_amount"),
        ).withColumnRenamed(group_col, "customer_account_type").orderBy("customer_account_type")
    q = F.col("percentiles")
    return grouped_percentiles(df, group_col, "total_trade_amount", [0.25, 0.5, 0.75]).select(
        F.col(group_col).alias("customer_account_type"),
        F.col("lo").alias("min_amount"),
        q[0].alias("q1_amount"),
        q[1].alias("median_amount"),
        q[2].alias("q3_amount"),
        F.col("hi").alias("max_amount"),
    ).orderBy("customer_account_type")


def filter_options(
    spark: SparkSession, volume_by_ticker: DataFrame, avg_price_by_sector: DataFrame, avg_amount_by_account: DataFrame
) -> DataFrame:
    """Filter choices from the published results: tickers, sectors and account types."""

    def options(df: DataFrame, column: str, kind: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .select(F.lit(kind).alias("option_type"), F.col(column).cast("string").alias("value"))
            .distinct()
        )

    out = (
        options(volume_by_ticker, "stock_ticker", "ticker")
        .unionByName(options(avg_price_by_sector, "stock_sector", "sector"))
        .unionByName(options(avg_amount_by_account, "customer_account_type", "account_type"))
    )
    kind_order = F.array_position(F.array(F.lit("ticker"), F.lit("sector"), F.lit("account_type")), F.col("option_type"))
    return out.orderBy(kind_order, "value")


# Each chart's table with the number of its key columns.
CHARTS = {
    "amount_by_ticker": (amount_by_ticker, 1),
    "sector_price": (sector_price, 1),
    "buy_sell_counts": (buy_sell_counts, 1),
    "activity_by_weekday": (activity_by_weekday, 1),
    "trades_per_customer": (trades_per_customer, 1),
    "top_customers": (top_customers, 1),
    "amount_distribution": (amount_distribution, 1),
    "sector_price_by_type": (sector_price_by_type, 2),
    "holiday_avg_amount": (holiday_avg_amount, 1),
    "holiday_amount_share": (holiday_amount_share, 1),
    "holiday_sector_amount": (holiday_sector_amount, 2),
    "trade_size_tiers": (trade_size_tiers, 1),
}
