"""Live monitors and derived tables over the parsed trade stream.

Running aggregates (counts per size tier, volume per ticker, exact amount per
tier and type, the filtered row count) are streaming aggregations whose
state lives in the checkpoint; each trigger replaces a small result table
with the complete current result.

The latest-trades table and the de-duplicated trade table are maintained per
micro-batch with ``foreachBatch``. Each batch writes its own folder
``batch=<id>`` (replaced if the batch is retried), so a restart never adds a
row twice:

* latest: the previous batch's top-k merged with the new rows, top-k again;
* dedup: a streaming aggregation keeps each transaction id's earliest
  message in the state store and emits an id once, in the batch that first
  sees it (``run_dedup``).

A running query removes results that newer ones replaced, once readers have had
time to finish (``sinks.Replaced``), so it never leaves more than an hour's worth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.columns import size_tier, sum_to_cents
from tickflow.sources import sinks


def trade_size_tiers(trades: DataFrame) -> DataFrame:
    """Running count of trades per quantity size tier."""
    return trades.groupBy(size_tier("quantity").alias("Tier")).agg(F.count(F.lit(1)).alias("Count"))


def filtered_count(
    trades: DataFrame, tickers: list[str], account_types: list[str], sectors: list[str], start, end
) -> DataFrame:
    """Running count of trades matching the dashboard selection (empty lists mean no filter)."""
    from tickflow.operators.dashboard import filter_trades

    selected = filter_trades(trades, tickers, sectors, account_types, start, end)
    return selected.agg(F.count(F.lit(1)).alias("row_count"))


def volume_by_ticker(trades: DataFrame) -> DataFrame:
    """Running total quantity and trade count per ticker text as sent."""
    return trades.groupBy("stock_ticker").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"), F.count(F.lit(1)).alias("trade_count")
    )


def amount_by_tier_and_type(trades: DataFrame) -> DataFrame:
    """Running exact total amount (cents) and trade count per liquidity tier and transaction type."""
    return trades.groupBy("stock_liquidity_tier", "transaction_type").agg(
        sum_to_cents("total_trade_amount").alias("total_amount"), F.count(F.lit(1)).alias("trade_count")
    )


def run_complete(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
    readable_seconds: float = sinks.READABLE_SECONDS,
):
    """Keep the complete result of a streaming aggregation in a stored table, replaced per trigger."""
    replaced = sinks.Replaced(readable_seconds)

    def replace(batch: DataFrame, _batch_id: int) -> None:
        replaced.add(batch.sparkSession, sinks.write_table(batch, path))

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def run_per_batch(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    step: Callable[[SparkSession, DataFrame, int, str], DataFrame],
    available_now: bool = True,
    interval: str = "30 seconds",
    readable_seconds: float = sinks.READABLE_SECONDS,
):
    """Run ``step(spark, batch, batch_id, path)`` per micro-batch and store its rows in ``batch=<id>``.

    The rows of a batch replace those of earlier ones, which are removed in time.
    """
    replaced = sinks.Replaced(readable_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The step may read the micro-batch more than once; keep it for the duration of the write.
        batch.persist()
        try:
            rows = step(batch.sparkSession, batch, batch_id, path)
            rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()
        replaced.add(batch.sparkSession, f"{path}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def _last_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest stored batch (``before`` a given one), or None. Folders of other batches aren't read."""
    batches = [int(name.removeprefix("batch=")) for name in sinks.complete_folders(spark, path, "batch=")]
    last = max((b for b in batches if before is None or b < before), default=None)
    return None if last is None else spark.read.parquet(f"{path}/batch={last}")


def latest_step(k: int, order_col: str = "msg_offset"):
    """Per-batch step keeping the ``k`` rows with the largest ``order_col`` seen so far."""

    def step(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> DataFrame:
        previous = _last_batch(spark, path, before=batch_id)
        # The batch's own top-k first (a per-partition top-k), so only 2k rows are merged.
        candidates = batch.orderBy(F.desc(order_col)).limit(k)
        if previous is not None:
            candidates = candidates.unionByName(previous)
        return candidates.dropDuplicates([order_col]).orderBy(F.desc(order_col)).limit(k)

    return step


def read_latest(spark: SparkSession, path: str, k: int, order_col: str = "msg_offset") -> DataFrame | None:
    """The newest stored top-k, numbered from 1 for the largest ``order_col``; None before the first batch."""
    from pyspark.sql import Window

    stored = _last_batch(spark, path)
    if stored is None:
        return None
    top = stored.orderBy(F.desc(order_col)).limit(k)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc(order_col))).cast("int").alias("position"),
        *[c for c in top.columns],
    ).orderBy("position")


def first_deliveries(stream: DataFrame, key: str = "transaction_id", order_col: str = "msg_offset") -> DataFrame:
    """Per key, its earliest message and the micro-batch times it was first and last seen.

    A streaming aggregation: the state store keeps one row per key, so
    redeliveries are recognised without reading any stored table. In update
    mode each micro-batch emits the keys it touched; a key is new exactly when
    it was first and last seen in this micro-batch (the batch timestamp is fixed
    per batch and kept in the offset log, so a retried batch sees the same one;
    consecutive batches start at least a millisecond apart). For many keys use
    the RocksDB state store provider.
    """
    columns = stream.columns
    return (
        stream.where(F.col(key).isNotNull())
        .withColumn("__seen", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*columns), F.col(order_col)).alias("__first"),
            F.min("__seen").alias("__first_seen"),
            F.max("__seen").alias("__last_seen"),
        )
    )


def run_dedup(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    key: str = "transaction_id",
    order_col: str = "msg_offset",
    available_now: bool = True,
    interval: str = "30 seconds",
    corrections: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda new: new,
    finish: Callable[[SparkSession], None] = lambda spark: None,
):
    """Append each key's first delivery to ``path`` once, one folder per micro-batch (replaced on retry).

    With ``corrections``, a key's first delivery is appended again whenever more of its messages arrive, so that
    ``earliest`` also finds one that was read after a later delivery. ``prepare`` changes what is stored of a
    micro-batch, and ``finish`` runs after it is stored.
    """
    columns = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch if corrections else batch.where(F.col("__first_seen") == F.col("__last_seen"))
        new = prepare(new.select("__first.*").select(*columns))
        new.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finish(batch.sparkSession)

    writer = (
        first_deliveries(stream, key, order_col)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def earliest(rows: DataFrame, key: str = "transaction_id", order_col: str = "msg_offset") -> DataFrame:
    """The row with the smallest ``order_col`` of each key."""
    first = rows.groupBy(key).agg(F.min_by(F.struct(*rows.columns), order_col).alias("first"))
    return first.select("first.*")


def late_trades(trades: DataFrame) -> DataFrame:
    """Per ``timestamp`` day: trades and amount that arrived on that day (UTC) or before, and those that came later.

    Trades without a valid day are left out; missing amounts add nothing.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int"))
    delay = F.datediff(arrived, F.col("timestamp"))
    late, amount = delay > 0, F.when(~F.isnan("total_trade_amount"), F.col("total_trade_amount"))
    zero = F.lit(0.0)
    return (
        trades.where(F.col("timestamp").isNotNull())
        .groupBy("timestamp")
        .agg(
            F.count_if(~late).alias("on_time_trades"),
            F.count_if(late).alias("late_trades"),
            F.coalesce(F.sum(F.when(~late, amount)), zero).alias("on_time_amount"),
            F.coalesce(F.sum(F.when(late, amount)), zero).alias("late_amount"),
            F.greatest(F.max(delay), F.lit(0)).alias("longest_delay_days"),
        )
    )


#: Days after a purchase in which a sale counts as quick.
QUICK_DAYS = 7

RESALES = (
    "customer_id bigint, stock_ticker string, buy_date date, bought_quantity bigint, sold_quantity bigint, last_sale_date date"
)


def bought_and_sold(trades: DataFrame) -> DataFrame:
    """Quantities bought and sold by customer, ticker and day; each is null where there was no such trade."""
    counted = trades.where(F.col("transaction_type").isin("BUY", "SELL"))
    counted = counted.select("customer_id", "stock_ticker", "timestamp", "transaction_type", F.col("quantity").try_cast("bigint").alias("quantity"))
    kinds = {"bought": "BUY", "sold": "SELL"}
    return counted.dropna().groupBy("customer_id", "stock_ticker", "timestamp").agg(
        *[F.sum(F.when(F.col("transaction_type") == kind, F.col("quantity"))).alias(name) for name, kind in kinds.items()]
    )


def quick_resales(days: DataFrame) -> DataFrame:
    """What was bought on a day and what its customer sold of that stock from then until seven days later.

    ``days`` has sums of ``bought_and_sold``, in any number of parts. A sale goes to each day that it may follow, so one
    grouping brings both sides together.
    """
    bought = days.where("bought IS NOT NULL").select("customer_id", "stock_ticker", F.col("timestamp").alias("buy_date"), "bought")
    day = F.explode(F.sequence(F.date_sub("timestamp", QUICK_DAYS), "timestamp")).alias("buy_date")
    sold = days.where("sold IS NOT NULL").select("customer_id", "stock_ticker", day, "sold", F.col("timestamp").alias("last_sale_date"))
    both = bought.unionByName(sold, allowMissingColumns=True).groupBy("customer_id", "stock_ticker", "buy_date")
    summed = both.agg(
        F.sum("bought").alias("bought_quantity"), F.sum("sold").alias("sold_quantity"), F.max("last_sale_date").alias("last_sale_date")
    )
    return summed.dropna()


def run_quick_resales(trades: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"):
    """Keep ``path``/result current: the quick resales among all first deliveries so far.

    Each micro-batch adds its own sums, so a trade counts however late it comes and a restart counts nothing twice.
    """
    days = "customer_id bigint, stock_ticker string, timestamp date, bought bigint, sold bigint"
    replaced = sinks.Replaced()

    def replace(spark: SparkSession) -> None:
        resales = quick_resales(sinks.read_or_empty(spark, f"{path}/days", days))
        replaced.add(spark, sinks.write_table(resales, f"{path}/result"))

    columns = ["transaction_id", "msg_offset", "timestamp", "customer_id", "stock_ticker", "transaction_type", "quantity"]
    return run_dedup(
        trades.select(*columns), f"{path}/days", checkpoint,
        available_now=available_now, interval=interval, prepare=bought_and_sold, finish=replace,
    )
