"""DuckDB statements of what the batch jobs return, over the raw tables as views.

They state each result directly (long-form prices, ``quantile_cont`` for
exact percentiles, CASE expressions for the encode-then-decode round trips),
independently of how the Spark jobs compute it, and serve as a second engine
to compare the jobs with. The raw tables must be registered under their own
names: trades, dim_customer, dim_date, dim_stock, daily_trade_prices.
"""

from __future__ import annotations

TICKER_LIST = ", ".join(f"'STK{i:03d}'" for i in range(1, 21))
TICKER_COLUMNS = [f"STK{i:03d}" for i in range(1, 21)]
_ONE_HOT = {
    "transaction_type": ["BUY", "SELL"],
    "customer_account_type": ["Institutional", "Retail"],
    "stock_sector": ["Consumer", "Energy", "Finance", "Healthcare", "Technology"],
    "stock_industry": [
        "Asset Management", "Hardware", "Oil & Gas", "Pharmaceuticals", "Renewables", "Retail", "Software", "Utilities",
    ],
}


def _indicator_name(column: str, value: str) -> str:
    return f"{column}_{value}".replace("&", "and").replace(" ", "_")


def _encode_expressions(source: str = "") -> str:
    """Label codes and indicators of a merged row, in encoded column order."""
    p = source
    days = "', '".join(["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"])
    parts = [
        f"CAST(coalesce(list_position([{TICKER_LIST}], {p}stock_ticker) - 1, -1) AS INTEGER) AS stock_ticker",
        f"CAST({p}quantity AS DOUBLE) AS quantity",
        f"{p}average_trade_size AS average_trade_size",
        f"CAST(coalesce(list_position(['{days}'], {p}day_name) - 1, -1) AS INTEGER) AS day_name",
        f"CAST(CASE WHEN {p}is_weekend THEN 1 WHEN NOT {p}is_weekend THEN 0 ELSE -1 END AS INTEGER) AS is_weekend",
        f"CAST(CASE WHEN {p}is_holiday THEN 1 WHEN NOT {p}is_holiday THEN 0 ELSE -1 END AS INTEGER) AS is_holiday",
        f"{p}stock_liquidity_tier AS stock_liquidity_tier",
        f"{p}stock_price AS stock_price",
        f"{p}total_trade_amount AS total_trade_amount",
    ]
    for column, values in _ONE_HOT.items():
        for v in values:
            parts.append(f"coalesce({p}{column} = '{v}', false) AS \"{_indicator_name(column, v)}\"")
    return ",\n           ".join(parts)


ENCODE_EXPRESSIONS = _encode_expressions()


# Cleaned inputs and the 16-column merged table, as common table expressions.
MERGED_TRADES_CTE = """
WITH
p_long AS (
    SELECT date, stock_ticker,
           CASE WHEN isnan(stock_price) THEN NULL ELSE stock_price END AS v
    FROM daily_trade_prices
         UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))
),
p_med AS (
    SELECT stock_ticker, quantile_cont(v, 0.5) AS med, count(*) FILTER (WHERE v IS NULL) AS nulls
    FROM p_long GROUP BY stock_ticker
),
p_filled AS (
    SELECT l.date, l.stock_ticker, CASE WHEN l.v IS NULL THEN m.med ELSE l.v END AS v
    FROM p_long l JOIN p_med m USING (stock_ticker)
),
p_q AS (
    SELECT stock_ticker, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM p_filled GROUP BY stock_ticker
),
p_rule AS (
    SELECT f.stock_ticker,
           count(*) FILTER (WHERE f.v < q.q1 - 1.5 * (q.q3 - q.q1) OR f.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers,
           count(*) AS n,
           coalesce(bool_or(f.v = 0), false) AS has_zero
    FROM p_filled f JOIN p_q q USING (stock_ticker) GROUP BY f.stock_ticker
),
prices_long AS (
    SELECT f.date, f.stock_ticker,
           CASE WHEN r.outliers * 10 <= r.n THEN f.v
                WHEN r.has_zero THEN CASE WHEN f.v + 1 > 0 THEN ln(f.v + 1) END
                ELSE CASE WHEN f.v > 0 THEN ln(f.v) END END AS stock_price
    FROM p_filled f JOIN p_rule r USING (stock_ticker)
),
t0 AS (
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type,
           CAST(quantity AS DOUBLE) AS quantity,
           CASE WHEN isnan(average_trade_size) THEN NULL ELSE average_trade_size END AS average_trade_size,
           CASE WHEN isnan(cumulative_portfolio_value) THEN NULL ELSE cumulative_portfolio_value END AS cpv
    FROM trades
),
t_q AS (
    SELECT quantile_cont(quantity, 0.25) AS q1q, quantile_cont(quantity, 0.75) AS q3q,
           quantile_cont(average_trade_size, 0.25) AS q1a, quantile_cont(average_trade_size, 0.75) AS q3a,
           quantile_cont(cpv, 0.25) AS q1c, quantile_cont(cpv, 0.75) AS q3c
    FROM t0
),
t_rule AS (
    SELECT
      count(*) AS n,
      count(*) FILTER (WHERE quantity < q1q - 1.5 * (q3q - q1q) OR quantity > q3q + 1.5 * (q3q - q1q)) AS oq,
      count(*) FILTER (WHERE average_trade_size < q1a - 1.5 * (q3a - q1a)
                          OR average_trade_size > q3a + 1.5 * (q3a - q1a)) AS oa,
      coalesce(bool_or(quantity = 0), false) AS zq,
      coalesce(bool_or(average_trade_size = 0), false) AS za
    FROM t0, t_q
),
trades_clean AS (
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type,
           CASE WHEN oq * 10 <= n THEN quantity
                WHEN zq THEN CASE WHEN quantity + 1 > 0 THEN ln(quantity + 1) END
                ELSE CASE WHEN quantity > 0 THEN ln(quantity) END END AS quantity,
           CASE WHEN oa * 10 <= n THEN average_trade_size
                WHEN za THEN CASE WHEN average_trade_size + 1 > 0 THEN ln(average_trade_size + 1) END
                ELSE CASE WHEN average_trade_size > 0 THEN ln(average_trade_size) END END AS average_trade_size
    FROM t0, t_rule
),
merged AS (
    SELECT t.transaction_id, t.timestamp, t.customer_id, t.stock_ticker, t.transaction_type,
           t.quantity, t.average_trade_size,
           c.account_type AS customer_account_type,
           d.day_name, d.is_weekend, d.is_holiday,
           s.liquidity_tier AS stock_liquidity_tier, s.sector AS stock_sector, s.industry AS stock_industry,
           p.stock_price,
           p.stock_price * t.quantity AS total_trade_amount
    FROM trades_clean t
    LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
    LEFT JOIN dim_date d ON t.timestamp = d.date
    LEFT JOIN dim_stock s ON t.stock_ticker = s.stock_ticker
    LEFT JOIN prices_long p ON t.timestamp = p.date AND t.stock_ticker = p.stock_ticker
),
view AS (
    SELECT transaction_id, timestamp, customer_id,
           CASE WHEN stock_ticker IN ('STK001','STK002','STK003','STK004','STK005','STK006','STK007','STK008',
                                      'STK009','STK010','STK011','STK012','STK013','STK014','STK015','STK016',
                                      'STK017','STK018','STK019','STK020') THEN stock_ticker END AS stock_ticker,
           CASE WHEN transaction_type IN ('BUY','SELL') THEN transaction_type ELSE 'Unknown' END AS transaction_type,
           CASE WHEN customer_account_type IN ('Institutional','Retail') THEN customer_account_type
                ELSE 'Unknown' END AS customer_account_type,
           CASE WHEN stock_sector IN ('Consumer','Energy','Finance','Healthcare','Technology') THEN stock_sector
                ELSE 'Other' END AS stock_sector,
           stock_liquidity_tier,
           CASE day_name WHEN 'Monday' THEN 0 WHEN 'Tuesday' THEN 1 WHEN 'Wednesday' THEN 2
                WHEN 'Thursday' THEN 3 WHEN 'Friday' THEN 4 ELSE -1 END AS day_name,
           CASE WHEN is_weekend THEN 1 WHEN NOT is_weekend THEN 0 ELSE -1 END AS is_weekend,
           CASE WHEN is_holiday THEN 1 WHEN NOT is_holiday THEN 0 ELSE -1 END AS is_holiday,
           quantity, stock_price, total_trade_amount
    FROM merged
),
dash AS (
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, customer_account_type,
           CASE WHEN stock_sector = 'Other' THEN 'Unknown' ELSE stock_sector END AS stock_sector,
           stock_liquidity_tier, quantity, stock_price, total_trade_amount, day_name,
           CASE day_name WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday'
                WHEN 3 THEN 'Thursday' WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday'
                END AS day_name_str,
           is_weekend = 1 AS is_weekend,
           is_holiday = 1 AS is_holiday
    FROM view
),
enc AS (
    SELECT transaction_id, timestamp, customer_id, """ + ENCODE_EXPRESSIONS + """
    FROM merged
),
readable AS (
    SELECT transaction_id, timestamp, customer_id,
           CASE WHEN stock_ticker IN (""" + TICKER_LIST + """) THEN stock_ticker ELSE '-1' END AS stock_ticker,
           CASE WHEN transaction_type IN ('BUY','SELL') THEN transaction_type ELSE 'BUY' END AS transaction_type,
           quantity, average_trade_size,
           CASE WHEN customer_account_type IN ('Institutional','Retail') THEN customer_account_type
                ELSE 'Institutional' END AS customer_account_type,
           CASE WHEN day_name IN ('Monday','Tuesday','Wednesday','Thursday','Friday') THEN day_name ELSE '-1' END
               AS day_name,
           is_weekend, is_holiday, stock_liquidity_tier,
           CASE WHEN stock_sector IN ('Consumer','Energy','Finance','Healthcare','Technology') THEN stock_sector
                ELSE 'Consumer' END AS stock_sector,
           CASE WHEN stock_industry IN ('Asset Management','Hardware','Oil & Gas','Pharmaceuticals','Renewables',
                                        'Retail','Software','Utilities') THEN stock_industry
                ELSE 'Asset Management' END AS stock_industry,
           stock_price, total_trade_amount
    FROM merged
)
"""

AMOUNT_BY_TIER_AND_TYPE_SQL = MERGED_TRADES_CTE + """
SELECT stock_liquidity_tier, transaction_type,
       CAST(round(sum(CAST(total_trade_amount AS DECIMAL(28,6))), 2) AS DECIMAL(20,2)) AS total_amount
FROM view GROUP BY ALL ORDER BY stock_liquidity_tier NULLS FIRST, transaction_type NULLS FIRST
"""

VOLUME_BY_TICKER_SQL = MERGED_TRADES_CTE + """
SELECT stock_ticker, sum(quantity) AS total_trading_volume
FROM view GROUP BY ALL ORDER BY stock_ticker NULLS FIRST
"""

AVG_PRICE_BY_SECTOR_SQL = MERGED_TRADES_CTE + """
SELECT stock_sector, avg(stock_price) AS average_price FROM view GROUP BY ALL
"""

WEEKEND_BUY_SELL_SQL = MERGED_TRADES_CTE + """
SELECT transaction_type, count(*) AS count FROM view WHERE is_weekend = 1 GROUP BY ALL
"""

ACTIVE_CUSTOMERS_SQL = MERGED_TRADES_CTE + """
SELECT customer_id, count(transaction_id) AS transaction_count FROM view
GROUP BY ALL HAVING count(transaction_id) > 10
"""

AMOUNT_BY_WEEKDAY_SQL = MERGED_TRADES_CTE + """
SELECT day_name, sum(total_trade_amount) AS total_amount FROM view GROUP BY ALL ORDER BY total_amount DESC NULLS LAST
"""

TOP_TICKERS_SQL = MERGED_TRADES_CTE + """
SELECT stock_ticker, sum(quantity) AS total_quantity FROM view GROUP BY ALL
ORDER BY total_quantity DESC NULLS LAST, stock_ticker NULLS LAST LIMIT 5
"""

AVG_AMOUNT_BY_ACCOUNT_SQL = MERGED_TRADES_CTE + """
SELECT customer_account_type, avg(total_trade_amount) AS avg_trade_amount FROM view GROUP BY ALL
"""

COUNT_BY_HOLIDAY_SQL = MERGED_TRADES_CTE + """
SELECT is_holiday, count(*) AS transaction_count FROM view GROUP BY ALL
"""

WEEKEND_VOLUME_BY_SECTOR_SQL = MERGED_TRADES_CTE + """
SELECT stock_sector, sum(quantity) AS total_volume FROM view WHERE is_weekend = 1
GROUP BY ALL ORDER BY total_volume DESC NULLS LAST
"""

MERGED_TRADES_SQL = MERGED_TRADES_CTE + """
SELECT * FROM merged
"""

ANALYTICS_VIEW_SQL = MERGED_TRADES_CTE + """
SELECT * FROM view
"""

DASHBOARD_DATASET_SQL = MERGED_TRADES_CTE + """
SELECT * FROM dash
"""

AMOUNT_BY_TICKER_SQL = MERGED_TRADES_CTE + """
SELECT stock_ticker, coalesce(sum(total_trade_amount), 0) AS total_trading_volume
FROM dash WHERE stock_ticker IS NOT NULL GROUP BY ALL ORDER BY stock_ticker
"""

SECTOR_PRICE_SQL = MERGED_TRADES_CTE + """
SELECT stock_sector, avg(stock_price) AS average_price FROM dash GROUP BY ALL ORDER BY stock_sector
"""

BUY_SELL_COUNTS_SQL = MERGED_TRADES_CTE + """
SELECT transaction_type, count(*) AS count FROM dash GROUP BY ALL ORDER BY count DESC
"""

ACTIVITY_BY_WEEKDAY_SQL = MERGED_TRADES_CTE + """
SELECT day_name_str, count(*) AS total_activity FROM dash WHERE day_name_str IS NOT NULL
GROUP BY ALL ORDER BY min(day_name)
"""

TRADES_PER_CUSTOMER_SQL = MERGED_TRADES_CTE + """
SELECT customer_id, count(*) AS transaction_count FROM dash WHERE customer_id IS NOT NULL
GROUP BY ALL ORDER BY customer_id
"""

TOP_CUSTOMERS_SQL = MERGED_TRADES_CTE + """
SELECT customer_id, coalesce(sum(total_trade_amount), 0) AS total_trade_amount FROM dash
WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY total_trade_amount DESC, customer_id LIMIT 10
"""

SECTOR_PRICE_BY_TYPE_SQL = MERGED_TRADES_CTE + """
SELECT stock_sector, transaction_type, avg(stock_price) AS average_price FROM dash GROUP BY ALL
"""

HOLIDAY_AVG_AMOUNT_SQL = MERGED_TRADES_CTE + """
SELECT CASE WHEN is_holiday THEN 'Holiday' ELSE 'Regular Day' END AS day_type,
       avg(total_trade_amount) AS total_trade_amount FROM dash GROUP BY ALL
"""

HOLIDAY_AMOUNT_SHARE_SQL = MERGED_TRADES_CTE + """
SELECT day_type, total_trade_amount,
       CASE WHEN sum(total_trade_amount) OVER () <> 0
            THEN total_trade_amount / sum(total_trade_amount) OVER () END AS share
FROM (SELECT CASE WHEN is_holiday THEN 'Holiday' ELSE 'Regular Day' END AS day_type,
             coalesce(sum(total_trade_amount), 0) AS total_trade_amount FROM dash GROUP BY ALL)
"""

HOLIDAY_SECTOR_AMOUNT_SQL = MERGED_TRADES_CTE + """
SELECT stock_sector, CASE WHEN is_holiday THEN 'Holiday' ELSE 'Regular Day' END AS day_type,
       coalesce(sum(total_trade_amount), 0) AS total_trade_amount FROM dash GROUP BY ALL
"""

AMOUNT_DISTRIBUTION_SQL = MERGED_TRADES_CTE + """
SELECT customer_account_type,
       min(total_trade_amount) AS min_amount,
       quantile_cont(total_trade_amount, 0.25) AS q1_amount,
       quantile_cont(total_trade_amount, 0.5) AS median_amount,
       quantile_cont(total_trade_amount, 0.75) AS q3_amount,
       max(total_trade_amount) AS max_amount
FROM dash GROUP BY ALL
"""

FILTERED_TRADES_SQL = MERGED_TRADES_CTE + """
SELECT * FROM dash
WHERE stock_ticker IN ('STK001', 'STK005') AND customer_account_type IN ('Retail')
  AND timestamp BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

UNPIVOT_PRICES_SQL = """
SELECT date, stock_ticker, CASE WHEN isnan(stock_price) THEN NULL ELSE stock_price END AS stock_price
FROM daily_trade_prices UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))
"""

MEDIAN_FIT_SQL = """
SELECT stock_ticker AS imputation_cols, quantile_cont(v, 0.5) AS imputation_values
FROM (SELECT stock_ticker, CASE WHEN isnan(stock_price) THEN NULL ELSE stock_price END AS v
      FROM daily_trade_prices
           UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date)))))
GROUP BY stock_ticker HAVING count(*) FILTER (WHERE v IS NULL) > 0
"""

KEY_INTEGRITY_SQL = """
SELECT count(*) AS total_rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT transaction_id FROM trades GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trades)) AS exact_repeat_rows,
       count(*) FILTER (WHERE stock_ticker IS NULL) AS null_tickers,
       (SELECT count(*) FROM (SELECT transaction_id FROM trades GROUP BY 1 HAVING count(*) > 1)) > 0
           AS has_duplicate_ids
FROM trades
"""

def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Per-column null counts of the five batch inputs; NaN counts as null.
_NULLABLE_TABLES = {
    "trades": [("transaction_id", False), ("timestamp", False), ("customer_id", False), ("stock_ticker", False),
               ("transaction_type", False), ("quantity", False), ("average_trade_size", True),
               ("cumulative_portfolio_value", True)],
    "dim_customer": [("customer_key", False), ("customer_id", False), ("account_type", False),
                     ("avg_trade_size_baseline", True)],
    "dim_date": [(c, False) for c in ["date_key", "date", "day", "month", "month_name", "quarter", "year",
                                      "day_of_week", "day_name", "is_weekend", "is_holiday"]],
    "dim_stock": [(c, False) for c in ["stock_key", "stock_ticker", "company_name", "liquidity_tier", "sector",
                                       "industry"]],
    "daily_trade_prices": [("date", False)] + [(c, True) for c in TICKER_COLUMNS],
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if is_double else ''}) AS null_count, "
    f"count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if is_double else ''}) > 0 AS has_null FROM {t}"
    for t, cols in _NULLABLE_TABLES.items()
    for c, is_double in cols
)

# Long-form filled prices and trade measures, with their IQR statistics.
_PROFILE_CTE = """
WITH
p_long AS (
    SELECT date, stock_ticker, CASE WHEN isnan(stock_price) THEN NULL ELSE stock_price END AS v
    FROM daily_trade_prices
         UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))
),
p_filled AS (
    SELECT stock_ticker AS column_name, coalesce(v, quantile_cont(v, 0.5) OVER (PARTITION BY stock_ticker)) AS v
    FROM p_long
),
t_long AS (
    SELECT column_name, v FROM (
        SELECT CAST(quantity AS DOUBLE) AS quantity,
               CASE WHEN isnan(average_trade_size) THEN NULL ELSE average_trade_size END AS average_trade_size,
               CASE WHEN isnan(cumulative_portfolio_value) THEN NULL ELSE cumulative_portfolio_value END
                   AS cumulative_portfolio_value
        FROM trades)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (quantity, average_trade_size, cumulative_portfolio_value))
),
cols AS (
    SELECT 'daily_trade_prices' AS table_name, column_name, v FROM p_filled
    UNION ALL
    SELECT 'trades', column_name, v FROM t_long
),
q AS (
    SELECT table_name, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM cols GROUP BY ALL
),
profile AS (
    SELECT c.table_name, c.column_name, any_value(q.q1) AS q1, any_value(q.q3) AS q3,
           any_value(q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_fence,
           any_value(q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_fence,
           CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (
               WHERE c.v < q.q1 - 1.5 * (q.q3 - q.q1) OR c.v > q.q3 + 1.5 * (q.q3 - q.q1)) / count(*) END
               AS outlier_pct,
           count(*) FILTER (WHERE c.v < q.q1 - 1.5 * (q.q3 - q.q1) OR c.v > q.q3 + 1.5 * (q.q3 - q.q1)) * 10
               > count(*) AS over,
           coalesce(bool_or(c.v = 0), false) AS has_zero
    FROM cols c JOIN q USING (table_name, column_name)
    GROUP BY c.table_name, c.column_name
)
"""

IQR_OUTLIER_PROFILE_SQL = _PROFILE_CTE + """
SELECT table_name, column_name, q1, q3, lower_fence, upper_fence, outlier_pct FROM profile
"""

LOG_TRANSFORM_DECISIONS_SQL = _PROFILE_CTE + """
SELECT table_name, column_name, outlier_pct, has_zero,
       CASE WHEN NOT over THEN 'none' WHEN has_zero THEN 'ln(x+1)' ELSE 'ln(x)' END AS transform
FROM profile
"""

IMPUTATION_LOOKUP_SQL = """
SELECT imputation_cols AS column_name, CAST(NULL AS VARCHAR) AS original_value, imputation_values AS imputed_value
FROM (""" + MEDIAN_FIT_SQL + """)
"""

CLEAN_PRICES_SQL = "SELECT date, " + ", ".join(
    f"coalesce({_nan(c)}, (SELECT quantile_cont({_nan(c)}, 0.5) FROM daily_trade_prices)) AS {c}"
    for c in TICKER_COLUMNS
) + " FROM daily_trade_prices"


def _logged(c: str, stats: str) -> str:
    return (
        f"CASE WHEN NOT {stats}.over THEN {c} WHEN {stats}.has_zero THEN CASE WHEN {c} + 1 > 0 THEN ln({c} + 1) END "
        f"ELSE CASE WHEN {c} > 0 THEN ln({c}) END END"
    )


LOG_OUTLIER_PRICES_SQL = _PROFILE_CTE.replace("WITH\n", "WITH\nfilled AS (" + CLEAN_PRICES_SQL + "),\n", 1) + (
    "SELECT date, "
    + ", ".join(_logged(f"f.{c}", f"s{i}") + f" AS {c}" for i, c in enumerate(TICKER_COLUMNS))
    + " FROM filled f"
    + "".join(
        f" CROSS JOIN (SELECT over, has_zero FROM profile WHERE table_name = 'daily_trade_prices' "
        f"AND column_name = '{c}') s{i}"
        for i, c in enumerate(TICKER_COLUMNS)
    )
)

LOG_OUTLIER_TRADES_SQL = _PROFILE_CTE + (
    "SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, "
    + ", ".join(
        _logged(expr, f"s_{name}") + f" AS {name}"
        for name, expr in (
            ("quantity", "CAST(t.quantity AS DOUBLE)"),
            ("average_trade_size", _nan("t.average_trade_size")),
            ("cumulative_portfolio_value", _nan("t.cumulative_portfolio_value")),
        )
    )
    + " FROM trades t"
    + "".join(
        f" CROSS JOIN (SELECT over, has_zero FROM profile WHERE table_name = 'trades' AND column_name = '{n}') s_{n}"
        for n in ("quantity", "average_trade_size", "cumulative_portfolio_value")
    )
)

JOIN_COVERAGE_SQL = """
WITH price_keys AS (
    SELECT date, stock_ticker, count(*) AS k FROM daily_trade_prices
    UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date)))) GROUP BY ALL
)
SELECT 'customer' AS join_name, count(*) FILTER (WHERE k IS NULL) AS unmatched_rows,
       CAST(coalesce(sum(k - 1) FILTER (WHERE k > 1), 0) AS BIGINT) AS extra_rows
FROM trades t LEFT JOIN (SELECT customer_id, count(*) AS k FROM dim_customer GROUP BY 1) d
     ON t.customer_id = d.customer_id
UNION ALL
SELECT 'date', count(*) FILTER (WHERE k IS NULL), CAST(coalesce(sum(k - 1) FILTER (WHERE k > 1), 0) AS BIGINT)
FROM trades t LEFT JOIN (SELECT date, count(*) AS k FROM dim_date GROUP BY 1) d ON t.timestamp = d.date
UNION ALL
SELECT 'stock', count(*) FILTER (WHERE k IS NULL), CAST(coalesce(sum(k - 1) FILTER (WHERE k > 1), 0) AS BIGINT)
FROM trades t LEFT JOIN (SELECT stock_ticker, count(*) AS k FROM dim_stock GROUP BY 1) d
     ON t.stock_ticker = d.stock_ticker
UNION ALL
SELECT 'price', count(*) FILTER (WHERE k IS NULL), CAST(coalesce(sum(k - 1) FILTER (WHERE k > 1), 0) AS BIGINT)
FROM trades t LEFT JOIN price_keys d ON t.timestamp = d.date AND t.stock_ticker = d.stock_ticker
"""

ENCODE_WITH_SAVED_LOOKUPS_SQL = MERGED_TRADES_CTE + """
SELECT * FROM enc
"""

PREPARE_VISUALIZATION_SQL = MERGED_TRADES_CTE + """
SELECT * FROM readable
"""

ROUND_TRIP_CHECK_SQL = MERGED_TRADES_CTE + """
SELECT 'merged_only' AS side, * FROM (SELECT * FROM merged EXCEPT ALL SELECT * FROM readable)
UNION ALL
SELECT 'decoded_only' AS side, * FROM (SELECT * FROM readable EXCEPT ALL SELECT * FROM merged)
"""

LATEST_TRADES_SQL = MERGED_TRADES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, transaction_id DESC, customer_id NULLS FIRST,
            stock_ticker NULLS FIRST, transaction_type NULLS FIRST, quantity NULLS FIRST,
            average_trade_size NULLS FIRST, customer_account_type NULLS FIRST, day_name NULLS FIRST,
            is_weekend NULLS FIRST, is_holiday NULLS FIRST, stock_liquidity_tier NULLS FIRST,
            stock_sector NULLS FIRST, stock_industry NULLS FIRST, stock_price NULLS FIRST,
            total_trade_amount NULLS FIRST) AS INTEGER) AS position,
       (SELECT count(*) FROM readable) AS total_rows, *
FROM readable
ORDER BY position
LIMIT 100
"""

TRADE_SIZE_TIERS_SQL = MERGED_TRADES_CTE + """
SELECT CASE WHEN quantity > 5000 THEN 'High' WHEN quantity > 1000 THEN 'Medium' ELSE 'Low' END AS Tier,
       count(*) AS Count
FROM readable GROUP BY ALL
"""

VOCAB_FIRST_SEEN_DAYS_SQL = MERGED_TRADES_CTE + """
SELECT day_name, CAST(row_number() OVER (ORDER BY min(struct_pack(t := timestamp, i := transaction_id))) - 1 AS INTEGER)
       AS position
FROM merged WHERE day_name IS NOT NULL GROUP BY day_name
"""

VOCAB_SORTED_TICKERS_SQL = MERGED_TRADES_CTE + """
SELECT stock_ticker, CAST(row_number() OVER (ORDER BY stock_ticker) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT stock_ticker FROM merged WHERE stock_ticker IS NOT NULL)
"""

ONE_HOT_LOOKUP_SQL = MERGED_TRADES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS original_column, coalesce(string_agg('{c}_' || v, ',' ORDER BY v), '') "
    f"AS new_columns FROM (SELECT DISTINCT {c} AS v FROM merged WHERE {c} IS NOT NULL)"
    for c in _ONE_HOT
)

LABEL_LOOKUP_SQL = MERGED_TRADES_CTE + """
SELECT 'day_name' AS column_name, day_name AS original_value,
       CAST(row_number() OVER (ORDER BY min(struct_pack(t := timestamp, i := transaction_id))) - 1 AS INTEGER)
           AS encoded_value
FROM merged WHERE day_name IS NOT NULL GROUP BY day_name
UNION ALL
SELECT 'stock_ticker', stock_ticker, CAST(row_number() OVER (ORDER BY stock_ticker) - 1 AS INTEGER)
FROM (SELECT DISTINCT stock_ticker FROM merged WHERE stock_ticker IS NOT NULL)
UNION ALL
SELECT * FROM (VALUES ('is_weekend', 'False', 0), ('is_weekend', 'True', 1),
                      ('is_holiday', 'False', 0), ('is_holiday', 'True', 1))
"""

INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    + (
        "CAST(" + " + ".join(f"count(*) FILTER (WHERE isnan({c}))" for c, d in cols if d) + " AS BIGINT)"
        if any(d for _, d in cols) else "CAST(0 AS BIGINT)"
    )
    + f" AS nan_cells FROM {t}"
    for t, cols in list(_NULLABLE_TABLES.items()) + [("trade_feed", [("msg_offset", False)])]
)

# Parsed feed messages: markers dropped, NaN tokens read as null, non-objects quarantined.
FEED_CTE = """
WITH
f AS (
    SELECT msg_offset, arrival_ts, value, regexp_replace(value, ':\\s*NaN', ': null', 'g') AS j
    FROM trade_feed WHERE trim(value) <> '"EOS"'
),
checked AS (
    SELECT *, CASE WHEN json_valid(j) THEN CASE WHEN json_type(j) = 'OBJECT' THEN j END END AS obj FROM f
),
classified AS (
    SELECT msg_offset, arrival_ts, value, obj AS j, obj IS NULL AS bad FROM checked
),
msgs AS (
    SELECT msg_offset, arrival_ts,
           CAST(j->>'transaction_id' AS BIGINT) AS transaction_id,
           TRY_CAST(j->>'timestamp' AS DATE) AS timestamp,
           CAST(j->>'customer_id' AS BIGINT) AS customer_id,
           j->>'stock_ticker' AS stock_ticker,
           j->>'transaction_type' AS transaction_type,
           CAST(j->>'quantity' AS DOUBLE) AS quantity,
           CAST(j->>'average_trade_size' AS DOUBLE) AS average_trade_size,
           j->>'customer_account_type' AS customer_account_type,
           j->>'day_name' AS day_name,
           CAST(j->>'is_weekend' AS BOOLEAN) AS is_weekend,
           CAST(j->>'is_holiday' AS BOOLEAN) AS is_holiday,
           j->>'stock_liquidity_tier' AS stock_liquidity_tier,
           j->>'stock_sector' AS stock_sector,
           j->>'stock_industry' AS stock_industry,
           CAST(j->>'stock_price' AS DOUBLE) AS stock_price,
           CAST(j->>'total_trade_amount' AS DOUBLE) AS total_trade_amount
    FROM classified WHERE NOT bad
),
stream_enc AS (
    SELECT msg_offset, transaction_id, timestamp, customer_id, """ + _encode_expressions() + """
    FROM msgs
)
"""

FEED_PARSE_ERRORS_SQL = FEED_CTE + """
SELECT msg_offset, arrival_ts, value FROM classified WHERE bad
"""

CONSUME_FEED_ENCODE_SQL = FEED_CTE + """
SELECT * FROM stream_enc
"""

STREAM_TRADE_SIZE_TIERS_SQL = FEED_CTE + """
SELECT CASE WHEN quantity > 5000 THEN 'High' WHEN quantity > 1000 THEN 'Medium' ELSE 'Low' END AS Tier,
       count(*) AS Count FROM msgs GROUP BY ALL
"""

STREAM_FILTERED_COUNT_SQL = FEED_CTE + """
SELECT count(*) AS row_count FROM msgs
WHERE stock_ticker IN ('STK001', 'STK005') AND customer_account_type = 'Retail'
  AND timestamp BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
"""

STREAM_VOLUME_BY_TICKER_SQL = FEED_CTE + """
SELECT stock_ticker, CAST(sum(CAST(quantity AS BIGINT)) AS BIGINT) AS total_quantity, count(*) AS trade_count
FROM msgs GROUP BY ALL
"""

STREAM_AMOUNT_BY_TIER_AND_TYPE_SQL = FEED_CTE + """
SELECT stock_liquidity_tier, transaction_type,
       CAST(round(sum(CAST(total_trade_amount AS DECIMAL(28,6))), 2) AS DECIMAL(20,2)) AS total_amount,
       count(*) AS trade_count
FROM msgs GROUP BY ALL
"""

STREAM_LATEST_TRADES_SQL = FEED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY msg_offset DESC) AS INTEGER) AS position, msg_offset, arrival_ts,
       transaction_id, timestamp, customer_id, stock_ticker, transaction_type, CAST(quantity AS BIGINT) AS quantity,
       total_trade_amount
FROM msgs ORDER BY msg_offset DESC LIMIT 100
"""

STREAM_DEDUP_TRADES_SQL = FEED_CTE + """
SELECT transaction_id, msg_offset, timestamp, customer_id, stock_ticker, transaction_type,
       CAST(quantity AS BIGINT) AS quantity, stock_price, total_trade_amount
FROM msgs WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
"""

_FINAL_CTE = MERGED_TRADES_CTE + """,
""" + FEED_CTE.replace("WITH\n", "", 1) + """,
final AS (
    SELECT 'history' AS source, * FROM enc
    UNION ALL
    SELECT 'stream' AS source, * EXCLUDE (msg_offset) FROM stream_enc
),
full_stocks AS (
    SELECT * EXCLUDE (source) REPLACE (""" + ", ".join(
        f"CAST(\"{_indicator_name(c, v)}\" AS INTEGER) AS \"{_indicator_name(c, v)}\""
        for c, values in _ONE_HOT.items() for v in values
    ) + """) FROM final
)
"""

FINAL_ENCODED_TABLE_SQL = _FINAL_CTE + """
SELECT * FROM final
"""

SANITIZE_COLUMNS_SQL = _FINAL_CTE + """
SELECT * FROM full_stocks
"""

ADHOC_HOLIDAY_ROWS_SQL = _FINAL_CTE + """
SELECT count(*) AS holiday_rows FROM full_stocks WHERE is_holiday = 1
"""

ADHOC_TECHNOLOGY_VOLUME_2024_SQL = _FINAL_CTE + """
SELECT sum(quantity) AS total_volume FROM full_stocks WHERE stock_sector_Technology = 1 AND year(timestamp) = 2024
"""

ADHOC_TOP_CUSTOMERS_SQL = _FINAL_CTE + """
SELECT customer_id, sum(total_trade_amount) AS total_trade_amount FROM full_stocks WHERE customer_id IS NOT NULL
GROUP BY ALL ORDER BY total_trade_amount DESC NULLS LAST, customer_id LIMIT 5
"""

ADHOC_SECTOR_BREAKDOWN_SQL = _FINAL_CTE + """
SELECT CASE WHEN stock_sector_Technology = 1 THEN 'Technology' WHEN stock_sector_Energy = 1 THEN 'Energy'
            WHEN stock_sector_Finance = 1 THEN 'Finance' WHEN stock_sector_Healthcare = 1 THEN 'Healthcare'
            WHEN stock_sector_Consumer = 1 THEN 'Consumer' END AS sector,
       count(*) AS trade_count, sum(total_trade_amount) AS total_amount
FROM full_stocks GROUP BY ALL
"""

RECONCILE_COUNTS_SQL = _FINAL_CTE + """
SELECT 'trades' AS stage, (SELECT count(*) FROM trades) AS row_count, 8 AS column_count
UNION ALL SELECT 'merged', (SELECT count(*) FROM merged), 16
UNION ALL SELECT 'encoded', (SELECT count(*) FROM enc), 29
UNION ALL SELECT 'stream', (SELECT count(*) FROM stream_enc), 30
UNION ALL SELECT 'final', (SELECT count(*) FROM final), 29
"""

_RESULTS = {
    "volume_by_ticker": ("stock_ticker", None, "total_trading_volume", VOLUME_BY_TICKER_SQL),
    "avg_price_by_sector": ("stock_sector", None, "average_price", AVG_PRICE_BY_SECTOR_SQL),
    "weekend_buy_sell": ("transaction_type", None, "count", WEEKEND_BUY_SELL_SQL),
    "active_customers": ("customer_id", None, "transaction_count", ACTIVE_CUSTOMERS_SQL),
    "amount_by_weekday": ("day_name", None, "total_amount", AMOUNT_BY_WEEKDAY_SQL),
    "top_tickers": ("stock_ticker", None, "total_quantity", TOP_TICKERS_SQL),
    "avg_amount_by_account": ("customer_account_type", None, "avg_trade_amount", AVG_AMOUNT_BY_ACCOUNT_SQL),
    "count_by_holiday": ("is_holiday", None, "transaction_count", COUNT_BY_HOLIDAY_SQL),
    "weekend_volume_by_sector": ("stock_sector", None, "total_volume", WEEKEND_VOLUME_BY_SECTOR_SQL),
    "amount_by_tier_and_type": ("stock_liquidity_tier", "transaction_type", "total_amount",
                                AMOUNT_BY_TIER_AND_TYPE_SQL),
}


def _result_body(sql: str) -> str:
    return sql[len(MERGED_TRADES_CTE):]


PUBLISH_ANALYTICS_SQL = MERGED_TRADES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result_name, CAST({k1} AS VARCHAR) AS group1, "
    f"{f'CAST({k2} AS VARCHAR)' if k2 else 'CAST(NULL AS VARCHAR)'} AS group2, CAST({m} AS DOUBLE) AS value "
    f"FROM ({_result_body(sql)})"
    for name, (k1, k2, m, sql) in _RESULTS.items()
)

FILTER_OPTIONS_SQL = MERGED_TRADES_CTE + """
SELECT 'ticker' AS option_type, stock_ticker AS value FROM (SELECT DISTINCT stock_ticker FROM view)
WHERE stock_ticker IS NOT NULL
UNION ALL
SELECT 'sector', stock_sector FROM (SELECT DISTINCT stock_sector FROM view) WHERE stock_sector IS NOT NULL
UNION ALL
SELECT 'account_type', customer_account_type FROM (SELECT DISTINCT customer_account_type FROM view)
WHERE customer_account_type IS NOT NULL
"""


TRADE_CONCENTRATION_SQL = """
SELECT key_column, CAST(rank AS INTEGER) AS rank, key_value, trade_count,
       CAST(trade_count AS DOUBLE) / (SELECT count(*) FROM trades) AS share
FROM (
    SELECT key_column, key_value, trade_count,
           row_number() OVER (PARTITION BY key_column ORDER BY trade_count DESC, key_value NULLS FIRST) AS rank
    FROM (
        SELECT 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS trade_count
        FROM trades GROUP BY customer_id
        UNION ALL
        SELECT 'stock_ticker', stock_ticker, count(*) FROM trades GROUP BY stock_ticker
    )
)
WHERE rank <= 10
"""

DAILY_PRICE_COVERAGE_SQL = """
SELECT stock_ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS price_rows,
       count(*) FILTER (WHERE stock_price IS NULL OR isnan(stock_price)) AS missing_prices,
       CAST(count(*) FILTER (WHERE stock_price IS NULL OR isnan(stock_price)) AS DOUBLE) / count(*) AS missing_share
FROM daily_trade_prices UNPIVOT INCLUDE NULLS (stock_price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))
GROUP BY ALL ORDER BY stock_ticker, month
"""

PORTFOLIO_VALUE_HISTORY_SQL = "WITH filled AS (" + CLEAN_PRICES_SQL + """),
prices AS (FROM filled UNPIVOT INCLUDE NULLS (price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))),
counted AS (
    SELECT customer_id, stock_ticker, timestamp AS day, CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END AS q
    FROM trades
    WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND transaction_type IN ('BUY', 'SELL')
      AND stock_ticker IN (SELECT stock_ticker FROM prices)
),
months AS (
    SELECT customer_id, CAST(last_day(CAST(unnest(generate_series(date_trunc('month', min(day)),
           (SELECT date_trunc('month', max(timestamp)) FROM trades), INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
    FROM counted GROUP BY customer_id
),
ends AS (SELECT DISTINCT month_end FROM months),
latest AS (
    SELECT month_end, stock_ticker, arg_max(price, (date, price)) AS price
    FROM ends JOIN prices ON date <= month_end GROUP BY ALL
),
held AS (
    SELECT customer_id, month_end, stock_ticker, sum(q) AS held
    FROM months JOIN counted USING (customer_id) WHERE day <= month_end GROUP BY ALL
)
SELECT customer_id, month_end,
       count(*) FILTER (WHERE held <> 0) AS open_positions,
       count(*) FILTER (WHERE held <> 0 AND price IS NULL) AS unpriced_positions,
       coalesce(sum(held * price) FILTER (WHERE held > 0), 0.0) AS long_value,
       coalesce(sum(held * price) FILTER (WHERE held < 0), 0.0) AS short_value
FROM held LEFT JOIN latest USING (month_end, stock_ticker) GROUP BY ALL
"""

NAMED_SQL_BATCH_SQL = MERGED_TRADES_CTE + """,
years AS (SELECT CAST(year(timestamp) AS VARCHAR) AS label, count(*) AS trades, sum(total_trade_amount) AS amount FROM view GROUP BY ALL),
types AS (
    SELECT transaction_type AS label, count(*) AS trades, max(total_trade_amount) AS largest
    FROM view WHERE quantity > 1000 GROUP BY ALL
)
SELECT 'turnover_by_year' AS statement, label, 'trades' AS measure, CAST(trades AS DOUBLE) AS value FROM years
UNION ALL SELECT 'turnover_by_year', label, 'amount', amount FROM years
UNION ALL SELECT 'large_trades_by_type', label, 'trades', trades FROM types
UNION ALL SELECT 'large_trades_by_type', label, 'largest_amount', largest FROM types
UNION ALL SELECT 'customers_by_ticker', stock_ticker, 'customers', count(DISTINCT customer_id) FROM view GROUP BY ALL
"""

STREAM_FINAL_TABLE_SQL = _FINAL_CTE + """
SELECT 'history' AS source, CAST(NULL AS BIGINT) AS msg_offset, * FROM enc
UNION ALL
SELECT 'stream', * FROM stream_enc
"""

STREAM_LATE_TRADES_SQL = FEED_CTE + """,
firsts AS (
    SELECT timestamp, CASE WHEN isnan(total_trade_amount) THEN NULL ELSE total_trade_amount END AS amount,
           date_diff('day', timestamp, CAST(epoch_ms(epoch_ms(arrival_ts)) AS DATE)) AS delay
    FROM msgs WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
)
SELECT timestamp, count(*) FILTER (WHERE delay <= 0) AS on_time_trades, count(*) FILTER (WHERE delay > 0) AS late_trades,
       coalesce(sum(amount) FILTER (WHERE delay <= 0), 0.0) AS on_time_amount,
       coalesce(sum(amount) FILTER (WHERE delay > 0), 0.0) AS late_amount,
       CAST(greatest(max(delay), 0) AS INTEGER) AS longest_delay_days
FROM firsts WHERE timestamp IS NOT NULL GROUP BY ALL
"""

EXPECTED_SQL = {
    "portfolio_value_history": PORTFOLIO_VALUE_HISTORY_SQL,
    "named_sql_batch": NAMED_SQL_BATCH_SQL,
    "stream_final_table": STREAM_FINAL_TABLE_SQL,
    "stream_late_trades": STREAM_LATE_TRADES_SQL,
    "amount_by_tier_and_type": AMOUNT_BY_TIER_AND_TYPE_SQL,
    "volume_by_ticker": VOLUME_BY_TICKER_SQL,
    "avg_price_by_sector": AVG_PRICE_BY_SECTOR_SQL,
    "weekend_buy_sell": WEEKEND_BUY_SELL_SQL,
    "active_customers": ACTIVE_CUSTOMERS_SQL,
    "amount_by_weekday": AMOUNT_BY_WEEKDAY_SQL,
    "top_tickers": TOP_TICKERS_SQL,
    "avg_amount_by_account": AVG_AMOUNT_BY_ACCOUNT_SQL,
    "count_by_holiday": COUNT_BY_HOLIDAY_SQL,
    "weekend_volume_by_sector": WEEKEND_VOLUME_BY_SECTOR_SQL,
    "build_merged_trades": MERGED_TRADES_SQL,
    "analytics_view": ANALYTICS_VIEW_SQL,
    "dashboard_dataset": DASHBOARD_DATASET_SQL,
    "amount_by_ticker": AMOUNT_BY_TICKER_SQL,
    "sector_price": SECTOR_PRICE_SQL,
    "buy_sell_counts": BUY_SELL_COUNTS_SQL,
    "activity_by_weekday": ACTIVITY_BY_WEEKDAY_SQL,
    "trades_per_customer": TRADES_PER_CUSTOMER_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "sector_price_by_type": SECTOR_PRICE_BY_TYPE_SQL,
    "holiday_avg_amount": HOLIDAY_AVG_AMOUNT_SQL,
    "holiday_amount_share": HOLIDAY_AMOUNT_SHARE_SQL,
    "holiday_sector_amount": HOLIDAY_SECTOR_AMOUNT_SQL,
    "amount_distribution": AMOUNT_DISTRIBUTION_SQL,
    "filtered_trades": FILTERED_TRADES_SQL,
    "unpivot_prices": UNPIVOT_PRICES_SQL,
    "median_fit": MEDIAN_FIT_SQL,
    "key_integrity": KEY_INTEGRITY_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "iqr_outlier_profile": IQR_OUTLIER_PROFILE_SQL,
    "log_transform_decisions": LOG_TRANSFORM_DECISIONS_SQL,
    "imputation_lookup": IMPUTATION_LOOKUP_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "log_outlier_prices": LOG_OUTLIER_PRICES_SQL,
    "log_outlier_trades": LOG_OUTLIER_TRADES_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "encode_with_saved_lookups": ENCODE_WITH_SAVED_LOOKUPS_SQL,
    "prepare_visualization": PREPARE_VISUALIZATION_SQL,
    "round_trip_check": ROUND_TRIP_CHECK_SQL,
    "latest_trades": LATEST_TRADES_SQL,
    "trade_size_tiers": TRADE_SIZE_TIERS_SQL,
    "vocab_first_seen_days": VOCAB_FIRST_SEEN_DAYS_SQL,
    "vocab_sorted_tickers": VOCAB_SORTED_TICKERS_SQL,
    "one_hot_lookup": ONE_HOT_LOOKUP_SQL,
    "label_lookup": LABEL_LOOKUP_SQL,
    "ingest_raw_tables": INGEST_RAW_TABLES_SQL,
    "feed_parse_errors": FEED_PARSE_ERRORS_SQL,
    "consume_feed_encode": CONSUME_FEED_ENCODE_SQL,
    "stream_trade_size_tiers": STREAM_TRADE_SIZE_TIERS_SQL,
    "stream_filtered_count": STREAM_FILTERED_COUNT_SQL,
    "stream_volume_by_ticker": STREAM_VOLUME_BY_TICKER_SQL,
    "stream_amount_by_tier_and_type": STREAM_AMOUNT_BY_TIER_AND_TYPE_SQL,
    "stream_latest_trades": STREAM_LATEST_TRADES_SQL,
    "stream_dedup_trades": STREAM_DEDUP_TRADES_SQL,
    "final_encoded_table": FINAL_ENCODED_TABLE_SQL,
    "sanitize_columns": SANITIZE_COLUMNS_SQL,
    "adhoc_holiday_rows": ADHOC_HOLIDAY_ROWS_SQL,
    "adhoc_technology_volume_2024": ADHOC_TECHNOLOGY_VOLUME_2024_SQL,
    "adhoc_top_customers": ADHOC_TOP_CUSTOMERS_SQL,
    "adhoc_sector_breakdown": ADHOC_SECTOR_BREAKDOWN_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "publish_analytics": PUBLISH_ANALYTICS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "trade_concentration": TRADE_CONCENTRATION_SQL,
    "daily_price_coverage": DAILY_PRICE_COVERAGE_SQL,
}
