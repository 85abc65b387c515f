"""Declared schemas of the raw trading tables and the fixed category vocabularies.

Every raw table is read against the schema declared here; a file whose column
names or types differ is rejected instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Ticker columns of the wide daily price table, in column order.
TICKERS = [f"STK{i:03d}" for i in range(1, 21)]

TRADES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("average_trade_size", T.DoubleType()),
        T.StructField("cumulative_portfolio_value", T.DoubleType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("avg_trade_size_baseline", T.DoubleType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

DIM_STOCK = T.StructType(
    [
        T.StructField("stock_key", T.IntegerType()),
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("liquidity_tier", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

DAILY_TRADE_PRICES = T.StructType(
    [T.StructField("date", T.DateType())] + [T.StructField(t, T.DoubleType()) for t in TICKERS]
)

TRADE_FEED = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_TABLES = {
    "trades": TRADES,
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "dim_stock": DIM_STOCK,
    "daily_trade_prices": DAILY_TRADE_PRICES,
    "trade_feed": TRADE_FEED,
}

# The five tables of the daily batch job (the feed is read as a stream).
BATCH_TABLES = ["trades", "dim_customer", "dim_date", "dim_stock", "daily_trade_prices"]

# Columns of the merged trade table, in order, with their types.
MERGED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("average_trade_size", T.DoubleType()),
        T.StructField("customer_account_type", T.StringType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("stock_liquidity_tier", T.StringType()),
        T.StructField("stock_sector", T.StringType()),
        T.StructField("stock_industry", T.StringType()),
        T.StructField("stock_price", T.DoubleType()),
        T.StructField("total_trade_amount", T.DoubleType()),
    ]
)
MERGED_COLUMNS = MERGED.fieldNames()

# Saved label vocabularies: a value's code is its 0-based position.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
ALL_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
LABEL_VOCABULARIES = {"stock_ticker": TICKERS, "day_name": WEEKDAYS}
FLAG_COLUMNS = ["is_weekend", "is_holiday"]

# Saved one-hot vocabularies, in indicator order.
ONE_HOT_VOCABULARIES = {
    "transaction_type": ["BUY", "SELL"],
    "customer_account_type": ["Institutional", "Retail"],
    "stock_sector": ["Consumer", "Energy", "Finance", "Healthcare", "Technology"],
    "stock_industry": [
        "Asset Management",
        "Hardware",
        "Oil & Gas",
        "Pharmaceuticals",
        "Renewables",
        "Retail",
        "Software",
        "Utilities",
    ],
}

# Columns of the message a trade is published as, in order.
FEED_MESSAGE = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("average_trade_size", T.DoubleType()),
        T.StructField("customer_account_type", T.StringType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("stock_liquidity_tier", T.StringType()),
        T.StructField("stock_sector", T.StringType()),
        T.StructField("stock_industry", T.StringType()),
        T.StructField("stock_price", T.DoubleType()),
        T.StructField("total_trade_amount", T.DoubleType()),
    ]
)
