"""Row helpers that stay distributed: numbering by an order, expanding counted rows back into copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import warehouse_root
from tickflow.sources.sinks import write_and_reload

COPY_CHUNK = 100_000  # copies of one row emitted per task


def replicate(df: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (non-positive counts give none); the count column is dropped.

    A row with a large count is first cut into chunks of at most ``chunk``
    copies, the chunks are spread over tasks by a shuffle, and each task emits
    its chunks' copies, so no single task emits all copies of a heavily
    repeated row.
    """
    columns = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)))))
    spread_out = chunks.repartition(F.col("__chunk"), *[F.col(c) for c in columns])
    size = F.least(F.lit(chunk), n - F.col("__chunk") * F.lit(chunk)).cast("int")
    return spread_out.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), size))).select(*columns)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's 0-based place in the given total order, without collecting or a single-task sort.

    The rows are sorted by range and stored with their place in their own range; only the sizes of the ranges are
    then needed to shift these places.
    """
    ordered = df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id())
    ordered = write_and_reload(ordered, f"{warehouse_root(df.sparkSession)}/work/ordered")
    part, place = F.shiftright("__id", 33), F.col("__id").bitwiseAND((1 << 33) - 1)
    before, shifts = 0, []
    for r in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        shifts.append((r["part"], before))
        before += r["count"]
    shifts = F.broadcast(df.sparkSession.createDataFrame(shifts, "__part bigint, __before bigint"))
    joined = ordered.join(shifts, part == F.col("__part"))
    return joined.withColumn(name, (F.col("__before") + place).cast("int")).select(*df.columns, name)
