"""A stored trade table that takes corrections, and daily totals that follow it.

The table is stored by month. A correction writes only the months that it changes anew and then adds a snapshot, the
list of the folders that now make up the table. Readers of an earlier snapshot keep their rows, and a run that is
broken off leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.star import broadcast_if_bounded
from tickflow.schemas import RAW_TABLES
from tickflow.sources import sinks

SNAPSHOT = "month string, folder string"


def month_of(day: str = "timestamp") -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def _folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each month in the current snapshot."""
    return {r["month"]: r["folder"] for r in sinks.read_current(spark, f"{path}/snapshots", SNAPSHOT).collect()}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = RAW_TABLES["trades"]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """The trade table at ``path`` as of its newest snapshot."""
    return _read(spark, list(_folders(spark, path).values()))


def store_trades(trades: DataFrame, path: str, kept: dict[str, str] | None = None) -> None:
    """Store ``trades`` by month and make them, with the ``kept`` folders of other months, the table at ``path``."""
    spark, folder = trades.sparkSession, sinks.new_version(f"{path}/months")
    trades.withColumn("month", month_of()).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    written = spark.read.schema("month string").parquet(folder).distinct().collect()
    folders = dict(kept or {}) | {r["month"]: f"{folder}/month={r['month']}" for r in written}
    sinks.write_table(spark.createDataFrame(list(folders.items()), SNAPSHOT), f"{path}/snapshots")


def apply_corrections(spark: SparkSession, path: str, batch: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Bring the trade table at ``path`` up to date and return the days (``timestamp``) whose trades changed.

    Every stored row whose ``transaction_id`` is in ``batch`` or ``cancelled`` goes, then all rows of ``batch`` are
    added, repeats kept. So a batch may be applied again, also after a failure, and changes nothing more.
    """
    ids = batch.select("transaction_id").unionByName(cancelled.select("transaction_id")).distinct()
    ids = broadcast_if_bounded(sinks.write_and_reload(ids, f"{path}/work/ids"))
    folders = _folders(spark, path)
    replaced = _read(spark, list(folders.values())).join(ids, "transaction_id", "left_semi")
    days = replaced.select("timestamp").unionByName(batch.select("timestamp")).distinct()
    days = sinks.write_and_reload(days, f"{path}/work/days")
    months = {r["month"] for r in days.select(month_of().alias("month")).distinct().collect()}
    stale = _read(spark, [folder for month, folder in folders.items() if month in months])
    corrected = stale.join(ids, "transaction_id", "left_anti").unionByName(batch.select(*stale.columns))
    store_trades(corrected, path, {month: folder for month, folder in folders.items() if month not in months})
    return days


def daily_totals(trades: DataFrame) -> DataFrame:
    """Trades, distinct customers, total and largest quantity of each day and ticker; a null ticker is one of its own."""
    return trades.where("timestamp IS NOT NULL").groupBy("timestamp", "stock_ticker").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("total_quantity"),
        F.max("quantity").alias("largest_quantity"),
    )


def update_totals(spark: SparkSession, path: str, totals_path: str, days: DataFrame) -> DataFrame:
    """Work out the stored daily totals of ``days`` anew from the trade table at ``path``; all others are kept."""
    days = broadcast_if_bounded(days)
    months = {r["month"] for r in days.select(month_of().alias("month")).distinct().collect()}
    changed = _read(spark, [folder for month, folder in _folders(spark, path).items() if month in months])
    kept = sinks.read_current(spark, totals_path).join(days, "timestamp", "left_anti")
    return sinks.write_and_reload(kept.unionByName(daily_totals(changed.join(days, "timestamp", "left_semi"))), totals_path)
