"""Repair of raw trades: spellings, repeats, and the reason why a trade can't be trusted."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.star import broadcast_if_bounded

SPELLED = ["stock_ticker", "transaction_type"]


def plain_code(column: str) -> Column:
    """A code without spaces, tabs and line breaks around it and with a to z in capitals; null if nothing is left."""
    code = F.translate(F.btrim(F.col(column), F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(code != "", code)


def repair_spellings(trades: DataFrame) -> DataFrame:
    """``trades`` with plain ticker and type codes, and each row once that is then equal in all columns."""
    return trades.withColumns({c: plain_code(c) for c in SPELLED}).distinct()


def with_problem(trades: DataFrame, customers: DataFrame, stocks: DataFrame) -> DataFrame:
    """``trades``, from ``repair_spellings``, with ``problem``: the first that applies, or null.

    conflicting_id: another row has the same transaction id; unknown_customer and unknown_ticker: missing or not in
    their dimension; unknown_type: neither BUY nor SELL; bad_quantity: missing or not above 0. Customers are looked up
    once each, whatever their number of trades.
    """
    repeated = trades.groupBy("transaction_id").count().where("count > 1").select("transaction_id", F.lit(True).alias("__repeated"))
    unknown = trades.select("customer_id").distinct().join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
    known = stocks.select("stock_ticker").where("stock_ticker IS NOT NULL").distinct()
    looked_up = (
        trades.join(broadcast_if_bounded(repeated), "transaction_id", "left")
        .join(broadcast_if_bounded(unknown.withColumn("__stranger", F.lit(True))), "customer_id", "left")
        .join(broadcast_if_bounded(known.withColumn("__listed", F.lit(True))), "stock_ticker", "left")
    )
    problem = (
        F.when(F.col("__repeated"), "conflicting_id")
        .when(F.col("customer_id").isNull() | F.col("__stranger"), "unknown_customer")
        .when(F.col("__listed").isNull(), "unknown_ticker")
        .when(~F.coalesce(F.col("transaction_type").isin("BUY", "SELL"), F.lit(False)), "unknown_type")
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), "bad_quantity")
    )
    return looked_up.select(*trades.columns, problem.alias("problem"))
