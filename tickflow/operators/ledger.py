"""Trade by trade: positions, the trade before, and what was gained on shares bought and sold again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.scans import previous_row, running_sum
from tickflow.operators.star import broadcast_if_bounded
from tickflow.schemas import TICKERS

TRADE = ["transaction_id", "timestamp", "customer_id", "stock_ticker", "transaction_type", "quantity"]
POSITION = ["customer_id", "stock_ticker"]
IN_TIME = ["timestamp", "transaction_id"]


def signed_quantity() -> Column:
    """Shares that a trade adds to a position; null unless its type is exactly BUY or SELL."""
    bought = F.when(F.col("transaction_type") == "BUY", F.col("quantity"))
    return bought.when(F.col("transaction_type") == "SELL", -F.col("quantity"))


def running_positions(trades: DataFrame) -> DataFrame:
    """Every trade with ``position_after``, the shares of the stock that its customer holds right after it.

    Trades without customer, ticker or quantity and those of another type than BUY and SELL are left out. Trades that
    share day and id take effect together; repeated rows each count. Short positions are negative.
    """
    counted = trades.select(*TRADE).where(signed_quantity().isNotNull())
    return running_sum(counted, POSITION, IN_TIME, signed_quantity(), "position_after")


def previous_trades(new: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of ``new`` with the same customer's previous trade of that stock, from ``history`` or ``new``.

    ``new`` has one row for each ``transaction_id``. A trade is earlier by day, then by id. If several rows share
    both, the largest quantity and the last type count, so repeats change nothing. Without customer, ticker or day
    there is no previous trade.
    """
    new = new.select(*TRADE)
    complete = F.col("customer_id").isNotNull() & F.col("stock_ticker").isNotNull() & F.col("timestamp").isNotNull()
    wanted = broadcast_if_bounded(new.where(complete).select(*POSITION).distinct())
    history = history.select(*TRADE).join(wanted, POSITION, "left_semi").withColumn("new", F.lit(None).cast("struct<type:string,quantity:bigint>"))
    own = new.where(complete).withColumn("new", F.struct(F.col("transaction_type").alias("type"), "quantity"))
    places = history.unionByName(own).groupBy(*POSITION, *IN_TIME).agg(
        F.max("transaction_type").alias("type"), F.max("quantity").alias("quantity"), F.max("new").alias("new")
    )
    found = previous_row(places, POSITION, IN_TIME, [*IN_TIME, "type", "quantity"], "previous").where("new IS NOT NULL")
    found = found.withColumns({"transaction_type": F.col("new.type"), "quantity": F.col("new.quantity")})
    rest = new.where(~complete).withColumn("previous", F.lit(None).cast(found.schema["previous"].dataType))
    return found.select(*TRADE, "previous").unionByName(rest).select(
        *TRADE,
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        F.col("previous.timestamp").alias("previous_timestamp"),
        F.col("previous.type").alias("previous_type"),
        F.col("previous.quantity").alias("previous_quantity"),
    )


def price_on_each_day(prices_long: DataFrame, last: object) -> DataFrame:
    """(``stock_ticker``, ``timestamp``, ``price``) for every day up to ``last``: the latest price known by then.

    If a date repeats, its highest price counts.
    """
    dates = prices_long.groupBy("stock_ticker", "date").agg(F.max("stock_price").alias("price"))
    until = F.lead("date").over(Window.partitionBy("stock_ticker").orderBy("date"))
    until = F.coalesce(F.date_sub(until, 1), F.lit(last).cast("date"))
    days = dates.withColumn("until", until).where(F.col("date") <= F.col("until"))
    return days.select("stock_ticker", F.explode(F.sequence("date", "until")).alias("timestamp"), "price")


def realized_gains(trades: DataFrame, prices_long: DataFrame, tickers: list[str] = TICKERS) -> DataFrame:
    """Cost and proceeds of shares that were bought and sold again, by customer, ticker and year.

    Shares are matched first in, first out: the k-th share sold with the k-th bought, whichever came first, in the year
    of the later trade. All trades of a day have one price, so they are summed by day before anything is ordered, and
    a position has at most two rows for each day. Shares without a price on either side are counted apart. Trades
    that have no customer, day or positive quantity, another ticker or another type don't count.
    """
    side = F.when(signed_quantity() > 0, "BUY").otherwise("SELL")
    counted = trades.where(F.col("stock_ticker").isin(tickers) & (F.col("quantity") > 0) & signed_quantity().isNotNull())
    counted = counted.dropna(subset=["customer_id", "timestamp"])
    daily = counted.groupBy(*POSITION, side.alias("side"), "timestamp").agg(F.sum("quantity").alias("shares"))
    last = trades.agg(F.max("timestamp")).first()[0]
    daily = daily.join(broadcast_if_bounded(price_on_each_day(prices_long, last)), ["stock_ticker", "timestamp"], "left")
    so_far = Window.partitionBy(*POSITION, "side").orderBy("timestamp")
    daily = daily.withColumn("end", F.sum("shares").over(so_far))

    # The ends of both sides cut a position's shares into pieces. From the last piece back, the latest row seen of each
    # side is the trade that holds the piece.
    back = Window.partitionBy(*POSITION).orderBy(F.desc("end"), "side")
    trade = F.struct("timestamp", "price")
    pieces = daily.select(
        *POSITION,
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("shares"),
        F.last(F.when(F.col("side") == "BUY", trade), ignorenulls=True).over(back).alias("buy"),
        F.last(F.when(F.col("side") == "SELL", trade), ignorenulls=True).over(back).alias("sell"),
    ).where("shares > 0 AND buy IS NOT NULL AND sell IS NOT NULL")
    priced = F.col("buy.price").isNotNull() & F.col("sell.price").isNotNull()
    year = F.year(F.greatest("buy.timestamp", "sell.timestamp")).alias("year")
    return pieces.groupBy(*POSITION, year).agg(
        F.sum("shares").alias("matched_quantity"),
        F.coalesce(F.sum(F.when(~priced, F.col("shares"))), F.lit(0)).alias("unpriced_quantity"),
        F.coalesce(F.sum(F.when(priced, F.col("shares") * F.col("buy.price"))), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum(F.when(priced, F.col("shares") * F.col("sell.price"))), F.lit(0.0)).alias("proceeds"),
    )
