"""Star-schema work: wide prices to long form, the fact-to-dimension joins, join coverage.

The calendar, stock and long price tables have a size fixed by the calendar
and the ticker list, not by the trade volume; they are broadcast after a row
count confirms it, and joined by shuffle otherwise. The customer dimension
grows with the business, so it is joined by shuffle on customer_id; adaptive
execution splits the partitions of hot customers on the trade side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.schemas import MERGED_COLUMNS, TICKERS

# Row bounds below which a dimension is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Customers holding at least this share of trades are salted in a shuffle join.
HOT_KEY_SHARE = 0.01
SALTS = 64


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return broadcast_all_bounded([df], max_rows)[0]


def broadcast_all_bounded(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """Each table marked for broadcast when its row count is at most ``max_rows``.

    The counts of all tables are taken in one job, and each scan stops after
    ``max_rows + 1`` rows, so the check costs little even on a large table.
    """
    probes = [df.limit(max_rows + 1).select(F.lit(i).alias("__i")) for i, df in enumerate(dfs)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    sizes = {r["__i"]: r["n"] for r in union.groupBy("__i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if sizes.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]


def unpivot_prices(prices: DataFrame, tickers: list[str] = TICKERS) -> DataFrame:
    """One row per price row and ticker column: (date, stock_ticker, stock_price); nulls kept."""
    return prices.unpivot("date", tickers, "stock_ticker", "stock_price").select(
        "date", "stock_ticker", F.col("stock_price").cast("double").alias("stock_price")
    )


def project_trades(trades: DataFrame) -> DataFrame:
    """The trade columns the merged table keeps, measures as doubles; the portfolio value is dropped."""
    return trades.select(
        "transaction_id",
        "timestamp",
        "customer_id",
        "stock_ticker",
        "transaction_type",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("average_trade_size").cast("double").alias("average_trade_size"),
    )


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-null values of ``key`` holding at least ``share`` of the rows, busiest first.

    One aggregation pre-aggregated per task; only the hot values, at most 1/share of them, are collected.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = df.count()
    threshold = max(1, int(share * total))
    hot = counts.where(F.col("__n") >= threshold).orderBy(F.desc("__n"), F.asc(key)).collect()
    return [r[key] for r in hot]


def join_customer(trades: DataFrame, customers: DataFrame, hot: list | None = None, salts: int = SALTS) -> DataFrame:
    """Left join on customer_id, adding customer_account_type; repeated customer ids multiply rows.

    ``customers`` may be marked for broadcast by the caller. Otherwise this is a
    shuffle join on customer_id; the ``hot`` customers then get a salt: their
    trade rows are spread over ``salts`` values by a hash of the row (the same
    on every retry) and only their dimension rows are repeated once per salt,
    so no single task receives all trades of a busy customer.
    """
    cust = customers.select(F.col("customer_id").alias("__cid"), F.col("account_type").alias("customer_account_type"))
    if not hot:
        return trades.join(cust, trades["customer_id"] == cust["__cid"], "left").drop("__cid")
    is_hot = F.col("customer_id").isin(hot)
    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in trades.columns]), F.lit(salts))
    salted = trades.withColumn("__salt", F.when(is_hot, row_salt).otherwise(F.lit(0)).cast("long"))
    all_salts = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    repeated = cust.withColumn(
        "__csalt", F.explode(F.when(F.col("__cid").isin(hot), all_salts).otherwise(F.array(F.lit(0).cast("long"))))
    )
    on = (salted["customer_id"] == repeated["__cid"]) & (salted["__salt"] == repeated["__csalt"])
    return salted.join(repeated, on, "left").drop("__cid", "__salt", "__csalt")


def join_date(trades: DataFrame, dates: DataFrame) -> DataFrame:
    """Left join of the trade day to the calendar: day_name, is_weekend, is_holiday."""
    cal = dates.select(F.col("date").alias("__date"), "day_name", "is_weekend", "is_holiday")
    return trades.join(cal, trades["timestamp"] == cal["__date"], "left").drop("__date")


def join_stock(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left join on the ticker: liquidity tier, sector and industry with a stock_ prefix."""
    stk = stocks.select(
        F.col("stock_ticker").alias("__ticker"),
        F.col("liquidity_tier").alias("stock_liquidity_tier"),
        F.col("sector").alias("stock_sector"),
        F.col("industry").alias("stock_industry"),
    )
    return trades.join(stk, trades["stock_ticker"] == stk["__ticker"], "left").drop("__ticker")


def join_price(trades: DataFrame, prices_long: DataFrame) -> DataFrame:
    """Left join on the exact (day, ticker) to long-form prices; no price that day gives null."""
    px = prices_long.select(F.col("date").alias("__pdate"), F.col("stock_ticker").alias("__pticker"), "stock_price")
    on = (trades["timestamp"] == px["__pdate"]) & (trades["stock_ticker"] == px["__pticker"])
    return trades.join(px, on, "left").drop("__pdate", "__pticker")


def trade_amount(trades: DataFrame) -> DataFrame:
    """total_trade_amount = stock_price * quantity; null if either is null."""
    return trades.withColumn("total_trade_amount", F.col("stock_price") * F.col("quantity"))


def integrate_trades(
    trades: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    stocks: DataFrame,
    prices: DataFrame,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join trades to customers, calendar, stocks and long-form prices; add the trade amount.

    Keys match only when exactly equal; null matches nothing. A trade without a
    match keeps one row with nulls; repeated dimension keys multiply rows.
    ``cumulative_portfolio_value`` is dropped. The calendar, stock and price
    tables, and the customer columns used, are broadcast once a row count
    confirms their bound, so the fact table is shuffled at most once, for the
    customer join when the customers are too many; busy customers are then
    salted. Returns the 16 merged columns.
    """
    cust = customers.select("customer_id", "account_type")
    cal, stk, px, cust_b = broadcast_all_bounded([dates, stocks, unpivot_prices(prices), cust], broadcast_max_rows)
    joined = join_price(join_stock(join_date(project_trades(trades), cal), stk), px)
    hot = None if cust_b is not cust else hot_keys(trades, "customer_id")
    return trade_amount(join_customer(joined, cust_b, hot)).select(*MERGED_COLUMNS)


def _coverage(trades: DataFrame, keys: DataFrame, on: list[tuple[str, str]], name: str) -> DataFrame:
    """Unmatched trade rows and extra rows made by repeated keys, for one join.

    Matching keys are counted once per key value (a shuffle of the key side only,
    pre-aggregated), then joined to the per-key trade counts, so no trade row is
    ever multiplied.
    """
    key_cols = [k for k, _ in on]
    per_key = keys.groupBy(*[F.col(d).alias(k) for k, d in on]).agg(F.count(F.lit(1)).alias("__k"))
    per_key = per_key.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key_cols)))
    trade_keys = trades.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__n"))
    matched = trade_keys.join(per_key, key_cols, "left")
    return matched.agg(
        F.lit(name).alias("join_name"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(F.col("__k") > 1, F.col("__n") * (F.col("__k") - 1))), F.lit(0))
        .cast("bigint")
        .alias("extra_rows"),
    )


def join_coverage(
    trades: DataFrame, customers: DataFrame, dates: DataFrame, stocks: DataFrame, prices: DataFrame
) -> DataFrame:
    """Per join: trade rows without a match and extra rows made by repeated keys."""
    price_keys = unpivot_prices(prices).select("date", "stock_ticker")
    parts = [
        _coverage(trades, customers, [("customer_id", "customer_id")], "customer"),
        _coverage(trades, dates, [("timestamp", "date")], "date"),
        _coverage(trades, stocks, [("stock_ticker", "stock_ticker")], "stock"),
        _coverage(trades, price_keys, [("timestamp", "date"), ("stock_ticker", "stock_ticker")], "price"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
