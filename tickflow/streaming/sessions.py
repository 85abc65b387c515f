"""Trading sessions: runs of days on which a customer keeps trading, found while the trades stream in.

State is bounded: a session leaves it once no trade that is on time can still extend it, and so do the transaction ids
that are kept to recognise redeliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import sum_to_cents
from tickflow.streaming.feed import run_to_files

#: Days between two trades of one session at most, so that a weekend doesn't end it.
PAUSE_DAYS = 3

#: Days after which an arriving trade is late. Sessions stay open for them, and one day more for messages out of order.
LATE_DAYS = 7

SESSIONS = "customer_id bigint, first_day date, last_day date, trades bigint, total_amount decimal(20,2)"

#: Lets each task join the trades of a session before the shuffle, so a busy customer sends few rows.
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def with_delay(trades: DataFrame) -> DataFrame:
    """Trades that have an id, a customer and a day, with the days from ``timestamp`` to their arrival (UTC) as ``delay``."""
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int"))
    whole = trades.dropna(subset=["transaction_id", "customer_id", "timestamp", "arrival_ts"])
    return whole.withColumn("delay", F.datediff(arrived, "timestamp"))


def on_time() -> Column:
    """Whether a trade came within the time that sessions wait for it.

    One dated after its arrival doesn't count either: it would close the sessions of everybody else.
    """
    return F.col("delay").between(0, LATE_DAYS)


def trading_sessions(trades: DataFrame) -> DataFrame:
    """Finished sessions of each customer: first and last day, number of trades and their exact amount.

    ``trades`` is a stream from ``with_delay``. Trades that aren't on time are left out, and a redelivered one counts once.
    """
    counted = trades.where(on_time()).withColumn("day", F.col("timestamp").cast("timestamp"))
    counted = counted.withWatermark("day", f"{LATE_DAYS + 1} days").dropDuplicatesWithinWatermark(["transaction_id"])
    # Half a day more, so that a pause of just the allowed days still belongs to the session.
    session = F.session_window("day", f"{24 * PAUSE_DAYS + 12} hours")
    found = counted.groupBy("customer_id", session).agg(
        F.min("timestamp").alias("first_day"),
        F.max("timestamp").alias("last_day"),
        F.count(F.lit(1)).alias("trades"),
        sum_to_cents("total_trade_amount").alias("total_amount"),
    )
    return found.drop("session_window")


def run_sessions(trades: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> list:
    """Append finished sessions to ``path``/finished and trades that aren't on time to ``path``/late; returns both queries.

    Late trades keep their ``delay``. They may include redeliveries, also of trades that a session has counted.
    """
    conf = trades.sparkSession.conf
    before = conf.get(MERGE_BEFORE_SHUFFLE)
    conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        delayed = with_delay(trades)
        parts = {"finished": trading_sessions(delayed), "late": delayed.where(~on_time())}
        return [run_to_files(rows, f"{path}/{name}", f"{checkpoint}/{name}", available_now, interval) for name, rows in parts.items()]
    finally:
        conf.set(MERGE_BEFORE_SHUFFLE, before)
