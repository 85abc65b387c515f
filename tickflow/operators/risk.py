"""What present portfolios could lose in a day, by replaying past price changes on them, and how prices move together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.ledger import POSITION, signed_quantity
from tickflow.operators.star import broadcast_if_bounded
from tickflow.schemas import TICKERS

#: One day in so many is worse than the value at risk.
WORST_DAY_IN = 20

#: Customers whose scenarios a task works out together.
BLOCK = 1000


def daily_changes(prices_long: DataFrame, tickers: list[str]) -> np.ndarray:
    """Relative price change of each ticker (row) between each two successive dates; 0 where a price is missing.

    The table has one row for each date and ticker, so its size is set by the calendar, not by the trades.
    """
    dates = prices_long.groupBy("date").pivot("stock_ticker", tickers).agg(F.max("stock_price")).orderBy("date")
    prices = np.array([row[1:] for row in dates.collect()], float).reshape(-1, len(tickers))
    changes = prices[1:] / prices[:-1] - 1
    return np.nan_to_num(changes).T


def comovement(prices_long: DataFrame, tickers: list[str] = TICKERS) -> DataFrame:
    """How alike the prices of each two tickers move: ``correlation`` of their daily changes, and the ``days`` it rests on.

    A change is relative to the table's date before. Where either price is missing or not above 0 the change is missing,
    and a pair uses all days on which both have one. The correlation is null for fewer than two days and for a price
    that never changes. All pairs are worked out in one pass over the dates.
    """
    price = F.when(~F.isnan("stock_price") & (F.col("stock_price") > 0), F.col("stock_price"))
    daily = prices_long.groupBy("stock_ticker", "date").agg(F.max(price).alias("price"))
    before = F.lag("price").over(Window.partitionBy("stock_ticker").orderBy("date"))
    changes = daily.select("date", "stock_ticker", (F.col("price") / before - 1).alias("change"))
    dates = changes.groupBy("date").pivot("stock_ticker", tickers).agg(F.max("change"))

    def pair(a: str, b: str) -> Column:
        both = F.col(a) + F.col(b)
        spread = F.stddev_pop(F.when(both.isNotNull(), F.col(a))) * F.stddev_pop(F.when(both.isNotNull(), F.col(b)))
        correlation = F.try_divide(F.covar_pop(a, b), spread)
        return F.struct(
            F.lit(a).alias("ticker"), F.lit(b).alias("other_ticker"), F.count(both).alias("days"), correlation.alias("correlation")
        )

    pairs = [pair(a, b) for a, b in combinations(tickers, 2)]
    return dates.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def value_at_risk(trades: DataFrame, prices_long: DataFrame, tickers: list[str] = TICKERS) -> DataFrame:
    """``gross_value``, ``value_at_risk`` and ``expected_shortfall`` of each customer with a priced position.

    Holdings are what was bought less what was sold; short ones are negative. Each day's changes in the price table are
    one scenario. The value at risk is the loss of the scenario that one in twenty is no better than, and the expected
    shortfall the mean loss of these. Both are null if the table has fewer than two dates. Prices must be above 0;
    others don't count. Trades without customer, quantity or day and those of another type or ticker don't count.
    """
    prices = prices_long.withColumn("stock_price", F.when(~F.isnan("stock_price") & (F.col("stock_price") > 0), F.col("stock_price")))
    changes = daily_changes(prices, tickers)
    latest = prices.where("stock_price IS NOT NULL").groupBy("stock_ticker").agg(
        F.max(F.struct("date", "stock_price"))["stock_price"].alias("price")
    )
    number = F.array_position(F.array(*[F.lit(t) for t in tickers]), F.col("stock_ticker")) - 1
    counted = trades.dropna(subset=[*POSITION, "timestamp"]).where(F.col("stock_ticker").isin(tickers))
    held = counted.groupBy(*POSITION).agg(F.sum(signed_quantity()).alias("held")).where("held != 0")
    held = held.join(broadcast_if_bounded(latest), "stock_ticker").withColumn("value", F.col("held") * F.col("price"))
    portfolios = held.groupBy("customer_id").agg(
        F.sum(F.abs("value")).alias("gross_value"), F.sort_array(F.collect_list(F.struct(number.alias("ticker"), "value"))).alias("positions")
    )
    portfolios = portfolios.select("customer_id", "gross_value", "positions.ticker", "positions.value")
    worst = -(-changes.shape[1] // WORST_DAY_IN)

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, BLOCK) for whole in batches for k in range(0, whole.num_rows, BLOCK)):
            values = np.zeros((batch.num_rows, len(tickers)))
            rows = np.repeat(np.arange(batch.num_rows), batch["ticker"].value_lengths().to_numpy())
            values[rows, batch["ticker"].flatten().to_numpy()] = batch["value"].flatten().to_numpy()
            risk = [pa.nulls(batch.num_rows, pa.float64())] * 2
            if worst:
                results = np.partition(values @ changes, worst - 1, axis=1)[:, :worst]
                risk = [pa.array(-results[:, -1]), pa.array(-results.mean(1))]
            names = ["customer_id", "gross_value", "value_at_risk", "expected_shortfall"]
            yield pa.RecordBatch.from_arrays([batch["customer_id"], batch["gross_value"], *risk], names)

    return portfolios.mapInArrow(replay, "customer_id bigint, gross_value double, value_at_risk double, expected_shortfall double")
