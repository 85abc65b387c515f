"""What the jobs about single trades return, as DuckDB statements over the raw tables."""

from tickflow.plans.expected_sql import CLEAN_PRICES_SQL, FEED_CTE, MERGED_TRADES_CTE, STREAM_DEDUP_TRADES_SQL

RUNNING_POSITIONS_SQL = """
SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, quantity,
       CAST(sum(CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END)
            OVER (PARTITION BY customer_id, stock_ticker ORDER BY timestamp, transaction_id) AS BIGINT) AS position_after
FROM trades
WHERE customer_id IS NOT NULL AND stock_ticker IS NOT NULL AND quantity IS NOT NULL AND transaction_type IN ('BUY', 'SELL')
"""

FEED_PREVIOUS_TRADES_SQL = "WITH new AS (" + STREAM_DEDUP_TRADES_SQL + """),
every AS (
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, quantity FROM trades
    UNION ALL
    SELECT transaction_id, timestamp, customer_id, stock_ticker, transaction_type, quantity FROM new
),
places AS (
    SELECT customer_id, stock_ticker, timestamp, transaction_id, max(transaction_type) AS type, max(quantity) AS quantity
    FROM every GROUP BY ALL
)
SELECT n.transaction_id, n.timestamp, n.customer_id, n.stock_ticker, n.transaction_type, n.quantity,
       p.transaction_id AS previous_transaction_id, p.timestamp AS previous_timestamp, p.type AS previous_type,
       p.quantity AS previous_quantity
FROM new n LEFT JOIN places p
  ON p.customer_id = n.customer_id AND p.stock_ticker = n.stock_ticker
 AND (p.timestamp < n.timestamp OR (p.timestamp = n.timestamp AND p.transaction_id < n.transaction_id))
QUALIFY row_number() OVER (PARTITION BY n.transaction_id ORDER BY p.timestamp DESC NULLS LAST, p.transaction_id DESC) = 1
"""

REALIZED_GAINS_SQL = "WITH filled AS (" + CLEAN_PRICES_SQL + """),
prices AS (
    SELECT stock_ticker, date, max(price) AS price
    FROM (FROM filled UNPIVOT INCLUDE NULLS (price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))) GROUP BY ALL
),
counted AS (
    SELECT customer_id, t.stock_ticker, transaction_type AS side, timestamp, quantity, price,
           sum(quantity) OVER (PARTITION BY customer_id, t.stock_ticker, transaction_type
                               ORDER BY timestamp, transaction_id, quantity ROWS UNBOUNDED PRECEDING) AS reached
    FROM trades t ASOF LEFT JOIN prices p ON t.stock_ticker = p.stock_ticker AND t.timestamp >= p.date
    WHERE customer_id IS NOT NULL AND quantity > 0 AND transaction_type IN ('BUY', 'SELL')
      AND t.stock_ticker IN (SELECT stock_ticker FROM prices)
),
matches AS (
    SELECT b.customer_id, b.stock_ticker, CAST(year(greatest(b.timestamp, s.timestamp)) AS INTEGER) AS year,
           least(b.reached, s.reached) - greatest(b.reached - b.quantity, s.reached - s.quantity) AS shares,
           b.price AS paid, s.price AS received
    FROM counted b JOIN counted s ON b.side = 'BUY' AND s.side = 'SELL' AND b.customer_id = s.customer_id
     AND b.stock_ticker = s.stock_ticker AND b.reached > s.reached - s.quantity AND s.reached > b.reached - b.quantity
)
SELECT customer_id, stock_ticker, year, CAST(sum(shares) AS BIGINT) AS matched_quantity,
       CAST(coalesce(sum(shares) FILTER (WHERE paid IS NULL OR received IS NULL), 0) AS BIGINT) AS unpriced_quantity,
       coalesce(sum(shares * paid) FILTER (WHERE received IS NOT NULL), 0.0) AS cost,
       coalesce(sum(shares * received) FILTER (WHERE paid IS NOT NULL), 0.0) AS proceeds
FROM matches GROUP BY ALL
"""

PORTFOLIO_VALUE_AT_RISK_SQL = """
WITH long AS (FROM daily_trade_prices UNPIVOT INCLUDE NULLS (price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))),
prices AS (
    SELECT stock_ticker, date, max(price) FILTER (WHERE price > 0 AND NOT isnan(price)) AS price FROM long GROUP BY ALL
),
changes AS (
    SELECT stock_ticker, date, coalesce(price / lag(price) OVER (PARTITION BY stock_ticker ORDER BY date) - 1, 0) AS change
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY stock_ticker ORDER BY date) > 1
),
latest AS (SELECT stock_ticker, arg_max(price, date) AS price FROM prices WHERE price IS NOT NULL GROUP BY ALL),
held AS (
    SELECT customer_id, stock_ticker, sum(CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END) AS shares
    FROM trades
    WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND transaction_type IN ('BUY', 'SELL')
    GROUP BY ALL HAVING shares <> 0
),
positions AS (SELECT customer_id, stock_ticker, shares * price AS value FROM held JOIN latest USING (stock_ticker)),
results AS (
    SELECT customer_id, date, sum(value * change) AS result FROM positions JOIN changes USING (stock_ticker) GROUP BY ALL
),
placed AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY result) AS place FROM results),
worst AS (SELECT CAST(ceil(count(DISTINCT date) / 20) AS BIGINT) AS k FROM changes),
risks AS (
    SELECT customer_id, -max(result) AS value_at_risk, -avg(result) AS expected_shortfall
    FROM placed, worst WHERE place <= k GROUP BY ALL
)
SELECT customer_id, sum(abs(value)) AS gross_value, any_value(value_at_risk) AS value_at_risk,
       any_value(expected_shortfall) AS expected_shortfall
FROM positions LEFT JOIN risks USING (customer_id) GROUP BY ALL
"""


def _plain(column: str) -> str:
    return f"nullif(translate(trim({column}, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"


REPAIR_TRADES_SQL = f"""
WITH plain AS (
    SELECT DISTINCT transaction_id, timestamp, customer_id, {_plain("stock_ticker")} AS stock_ticker,
           {_plain("transaction_type")} AS transaction_type, quantity,
           CASE WHEN NOT isnan(average_trade_size) THEN average_trade_size END AS average_trade_size,
           CASE WHEN NOT isnan(cumulative_portfolio_value) THEN cumulative_portfolio_value END AS cumulative_portfolio_value
    FROM trades
)
SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'conflicting_id'
    WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer'
    WHEN stock_ticker IS NULL OR stock_ticker NOT IN (SELECT stock_ticker FROM dim_stock) THEN 'unknown_ticker'
    WHEN coalesce(transaction_type, '') NOT IN ('BUY', 'SELL') THEN 'unknown_type'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END AS problem
FROM plain
"""

STREAM_QUICK_RESALES_SQL = "WITH new AS (" + STREAM_DEDUP_TRADES_SQL + """),
days AS (
    SELECT customer_id, stock_ticker, timestamp AS day, transaction_type AS type, sum(quantity) AS quantity FROM new
    WHERE customer_id IS NOT NULL AND stock_ticker IS NOT NULL AND timestamp IS NOT NULL AND quantity IS NOT NULL
      AND transaction_type IN ('BUY', 'SELL')
    GROUP BY ALL
)
SELECT b.customer_id, b.stock_ticker, b.day AS buy_date, CAST(any_value(b.quantity) AS BIGINT) AS bought_quantity,
       CAST(sum(s.quantity) AS BIGINT) AS sold_quantity, max(s.day) AS last_sale_date
FROM days b JOIN days s ON b.type = 'BUY' AND s.type = 'SELL' AND b.customer_id = s.customer_id
 AND b.stock_ticker = s.stock_ticker AND s.day BETWEEN b.day AND b.day + 7
GROUP BY b.customer_id, b.stock_ticker, b.day
"""

PRICE_COMOVEMENT_SQL = """
WITH long AS (FROM daily_trade_prices UNPIVOT INCLUDE NULLS (price FOR stock_ticker IN (COLUMNS(* EXCLUDE (date))))),
prices AS (
    SELECT stock_ticker, date, max(price) FILTER (WHERE price > 0 AND NOT isnan(price)) AS price FROM long GROUP BY ALL
),
changes AS (
    SELECT stock_ticker, date, price / lag(price) OVER (PARTITION BY stock_ticker ORDER BY date) - 1 AS change FROM prices
)
SELECT a.stock_ticker AS ticker, b.stock_ticker AS other_ticker, count(a.change + b.change) AS days,
       corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON a.date = b.date AND a.stock_ticker < b.stock_ticker GROUP BY ALL
"""

TRADING_SESSIONS_SQL = FEED_CTE + """,
timely AS (
    SELECT customer_id, timestamp AS day, total_trade_amount AS amount
    FROM msgs
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
      AND date_diff('day', timestamp, CAST(epoch_ms(epoch_ms(arrival_ts)) AS DATE)) BETWEEN 0 AND 7
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
),
begun AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) > 3, true) AS begins FROM timely
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY customer_id ORDER BY day) AS session FROM begun
)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS trades,
       CAST(round(sum(CAST(CASE WHEN NOT isnan(amount) THEN amount END AS DECIMAL(28,6))), 2) AS DECIMAL(20,2)) AS total_amount
FROM numbered GROUP BY customer_id, session
HAVING max(day) + INTERVAL 84 HOURS <= (SELECT max(day) FROM timely) - INTERVAL 8 DAYS
"""

AMOUNT_BY_COMBINATION_SQL = MERGED_TRADES_CTE + """
SELECT stock_sector, stock_liquidity_tier, transaction_type, customer_account_type,
       concat_ws(',', CASE grouping(stock_sector) WHEN 0 THEN 'stock_sector' END,
                 CASE grouping(stock_liquidity_tier) WHEN 0 THEN 'stock_liquidity_tier' END,
                 CASE grouping(transaction_type) WHEN 0 THEN 'transaction_type' END,
                 CASE grouping(customer_account_type) WHEN 0 THEN 'customer_account_type' END) AS combined,
       count(*) AS trades, CAST(round(sum(CAST(total_trade_amount AS DECIMAL(28,6))), 2) AS DECIMAL(20,2)) AS total_amount
FROM dash GROUP BY CUBE (stock_sector, stock_liquidity_tier, transaction_type, customer_account_type)
"""

TRADE_SQL = {
    "price_comovement": PRICE_COMOVEMENT_SQL,
    "trading_sessions": TRADING_SESSIONS_SQL,
    "amount_by_combination": AMOUNT_BY_COMBINATION_SQL,
    "running_positions": RUNNING_POSITIONS_SQL,
    "feed_previous_trades": FEED_PREVIOUS_TRADES_SQL,
    "realized_gains": REALIZED_GAINS_SQL,
    "portfolio_value_at_risk": PORTFOLIO_VALUE_AT_RISK_SQL,
    "repair_trades": REPAIR_TRADES_SQL,
    "stream_quick_resales": STREAM_QUICK_RESALES_SQL,
}
