"""Ad-hoc SQL over the final encoded table.

The table is exposed as the view ``full_stocks`` under plain column names
(spaces become underscores) with boolean indicators as 0/1 integers, so
questions can sum or compare them. A caller's statement is checked before it
runs: ``spark.sql`` executes commands immediately, so the text is first
analysed with ``DESCRIBE QUERY``, which accepts only a single query and
rejects DDL, inserts and multiple statements. This is a guard against
accidents, not a sandbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIEW_NAME = "full_stocks"


class NotAQuery(ValueError):
    """The text is not a single read-only query."""


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Spaces in names become underscores; boolean columns become 0/1 integers."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = c.cast("int")
        out.append(c.alias(f.name.replace(" ", "_")))
    return df.select(*out)


def register(df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register the sanitized table as a temporary view and return it."""
    clean = sanitize_columns(df)
    clean.createOrReplaceTempView(name)
    return clean


def check_query(spark: SparkSession, sql: str) -> str:
    """The statement without a trailing semicolon, if it is one read-only query; else raise."""
    text = sql.strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    if not text:
        raise NotAQuery("empty statement")
    try:
        spark.sql(f"DESCRIBE QUERY {text}")
    except Exception as e:
        raise NotAQuery(f"not a single read-only query: {str(e).splitlines()[0]}") from e
    return text


def run_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run a checked read-only query and return its rows."""
    return spark.sql(check_query(spark, sql))


def run_named(spark: SparkSession, statements: dict[str, str]) -> dict[str, DataFrame]:
    """Run a name-to-SQL map of read-only queries, returning the DataFrames by name; an error names its statement."""
    results = {}
    for name, sql in statements.items():
        try:
            results[name] = run_query(spark, sql)
        except NotAQuery as e:
            raise NotAQuery(f"{name}: {e}") from e
    return results


# Sample questions answered over full_stocks.
HOLIDAY_ROWS_SQL = "SELECT COUNT(*) AS holiday_rows FROM full_stocks WHERE is_holiday = 1"

TECHNOLOGY_VOLUME_2024_SQL = """
SELECT SUM(quantity) AS total_volume FROM full_stocks
WHERE stock_sector_Technology = 1 AND timestamp >= DATE'2024-01-01' AND timestamp < DATE'2025-01-01'
"""

TOP_CUSTOMERS_SQL = """
SELECT customer_id, SUM(total_trade_amount) AS total_trade_amount FROM full_stocks
WHERE customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY total_trade_amount DESC NULLS LAST, customer_id
LIMIT 5
"""

SECTOR_BREAKDOWN_SQL = """
SELECT CASE WHEN stock_sector_Technology = 1 THEN 'Technology'
            WHEN stock_sector_Energy = 1 THEN 'Energy'
            WHEN stock_sector_Finance = 1 THEN 'Finance'
            WHEN stock_sector_Healthcare = 1 THEN 'Healthcare'
            WHEN stock_sector_Consumer = 1 THEN 'Consumer' END AS sector,
       COUNT(*) AS trade_count,
       SUM(total_trade_amount) AS total_amount
FROM full_stocks
GROUP BY 1
"""
