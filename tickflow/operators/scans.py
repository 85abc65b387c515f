"""Running sums and earlier rows within a key, for keys of any size.

A window over a key puts all its rows into one task, which fails for a customer with a third of all trades. Here the
rows are first sorted by range, so that a busy key is spread over many tasks. One row for each range and key then says
what came before the range, and each range is finished by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import warehouse_root
from tickflow.sources.sinks import write_and_reload

_RANGE = "__range"


def _in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` stored in ranges of keys and order, numbered in that order; rows equal in all of them stay together."""
    ranged = df.repartitionByRange(*keys, *order).withColumn(_RANGE, F.spark_partition_id())
    return write_and_reload(ranged, f"{warehouse_root(df.sparkSession)}/work/ranges")


def _with_carried(ranged: DataFrame, keys: list[str], summary: Column, carried: Column) -> DataFrame:
    """``ranged`` with ``__before``: what ``carried`` makes of the ``__summary`` of a key's earlier ranges.

    Only the first key of a range can have earlier ones, so the broadcast table has at most one row for each range.
    """
    summaries = ranged.groupBy(_RANGE, *keys).agg(summary.alias("__summary"))
    before = summaries.withColumn("__before", carried).where("__before IS NOT NULL").drop("__summary")
    return ranged.join(F.broadcast(before), [_RANGE, *keys], "left")


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of the same ``keys`` up to each row's place in ``order``.

    Rows that are equal in ``order`` share a place and so a sum. Rows with a null key are left out.
    """
    ranged = _in_ranges(df.dropna(subset=keys), keys, order)
    earlier = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    joined = _with_carried(ranged, keys, F.sum(value), F.sum("__summary").over(earlier))
    own = Window.partitionBy(_RANGE, *keys).orderBy(*order)
    total = F.coalesce(F.sum(value).over(own), F.lit(0)) + F.coalesce("__before", F.lit(0))
    return joined.select(*df.columns, total.alias(name))


def previous_row(df: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str) -> DataFrame:
    """``df`` with ``columns`` of the row before in ``order`` among those with the same ``keys``, as a struct.

    It is null for a key's first row. ``order`` must tell the rows of a key apart. Rows with a null key are left out.
    """
    ranged = _in_ranges(df.dropna(subset=keys), keys, order)
    row = F.struct(*columns)
    last = F.lag("__summary").over(Window.partitionBy(*keys).orderBy(_RANGE))
    joined = _with_carried(ranged, keys, F.max_by(row, F.struct(*order)), last)
    before = F.lag(row).over(Window.partitionBy(_RANGE, *keys).orderBy(*order))
    return joined.select(*df.columns, F.coalesce(before, "__before").alias(name))
