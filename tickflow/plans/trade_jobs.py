"""Jobs about single trades and positions, each a function of (spark, source_dir).

They read the raw trades, not the merged table, and return their result; those that store tables write below the
session's shared warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import corrections, ledger, reach, repair, risk, star
from tickflow.plans import feed_jobs, stages
from tickflow.session import apply_recommended_conf, output_dir
from tickflow.sources import sinks
from tickflow.sources.tables import read_table


def running_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger of all trades: each with the shares of that stock its customer holds right after it."""
    apply_recommended_conf(spark)
    return ledger.running_positions(read_table(spark, source_dir, "trades"))


def feed_previous_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each newly streamed trade beside the same customer's previous trade of that stock, from history or feed."""
    new = feed_jobs.stream_dedup_trades(spark, source_dir)
    return ledger.previous_trades(new, read_table(spark, source_dir, "trades"))


def realized_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer paid and received for shares bought and sold again, by stock and year."""
    apply_recommended_conf(spark)
    filled = stages.fill_prices(read_table(spark, source_dir, "daily_trade_prices")).prices
    return ledger.realized_gains(read_table(spark, source_dir, "trades"), star.unpivot_prices(filled))


def portfolio_value_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each customer's present portfolio could lose in a day, by all past days' price changes."""
    prices = star.unpivot_prices(read_table(spark, source_dir, "daily_trade_prices"))
    return risk.value_at_risk(read_table(spark, source_dir, "trades"), prices)


def price_comovement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How alike the prices of each two stocks move from day to day."""
    return risk.comovement(star.unpivot_prices(read_table(spark, source_dir, "daily_trade_prices")))


def customers_by_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different customers of each stock in the last 1, 3 and 12 months, month by month.

    The daily sketches behind it are stored; ``reach.customers_between`` answers for any other range from them.
    """
    apply_recommended_conf(spark)
    sketches = reach.customers_by_day(read_table(spark, source_dir, "trades"))
    return reach.trailing_customers(sinks.write_and_reload(sketches, output_dir(spark, source_dir, "customer_sketches")))


def repair_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """All trades with spellings repaired and repeats removed; doubtful ones stored apart, with their problem."""
    apply_recommended_conf(spark)
    trades, customers, stocks = (read_table(spark, source_dir, t) for t in ("trades", "dim_customer", "dim_stock"))
    plain = sinks.write_and_reload(repair.repair_spellings(trades), output_dir(spark, source_dir, "work/plain_trades"))
    judged = repair.with_problem(plain, customers, stocks)
    accepted = sinks.write_and_reload(judged.where("problem IS NULL"), output_dir(spark, source_dir, "accepted_trades"))
    doubtful = sinks.write_and_reload(judged.where("problem IS NOT NULL"), output_dir(spark, source_dir, "doubtful_trades"))
    return accepted.unionByName(doubtful)


def store_trade_table(trades: DataFrame, path: str) -> None:
    """Store a trade table that takes corrections, with its daily totals."""
    corrections.store_trades(trades, f"{path}/trades")
    stored = corrections.read_trades(trades.sparkSession, f"{path}/trades")
    sinks.write_table(corrections.daily_totals(stored), f"{path}/daily_totals")


def correct_trade_table(spark: SparkSession, path: str, batch: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Apply new, corrected and cancelled trades to a table from ``store_trade_table``; returns its daily totals.

    ``batch`` holds the new and corrected trades in full, ``cancelled`` the ``transaction_id`` of those to remove. Only
    months with a change are written anew, and only days with one are summed again.
    """
    days = corrections.apply_corrections(spark, f"{path}/trades", batch, cancelled)
    return corrections.update_totals(spark, f"{path}/trades", f"{path}/daily_totals", days)
