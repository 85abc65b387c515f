"""Data checks over whole tables: key integrity, round trips and stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.rows import replicate


def key_integrity(trades: DataFrame, id_col: str = "transaction_id", ticker_col: str = "stock_ticker") -> DataFrame:
    """One row: total rows, distinct and repeated ids, exact repeated rows, null tickers.

    Rows are first counted per distinct whole row (pre-aggregated per task, so
    a heavily repeated row costs nothing extra), then per id; only these
    counts are shuffled. Nulls equal nulls and NaN equals NaN.
    """
    per_row = trades.groupBy(*trades.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = per_row.groupBy(id_col).agg(
        F.sum("__copies").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.sum(F.when(F.col(ticker_col).isNull(), F.col("__copies")).otherwise(0)).alias("__null_tickers"),
    )
    out = per_id.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(id_col).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col(id_col).isNotNull() & (F.col("__rows") > 1)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum(F.col("__rows") - F.col("__distinct_rows")), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
        F.coalesce(F.sum("__null_tickers"), F.lit(0)).cast("bigint").alias("null_tickers"),
    )
    return out.withColumn("has_duplicate_ids", F.col("repeated_ids") > 0)


def round_trip_differences(
    rows: DataFrame, original: str, columns: list[str], left: str = "merged_only", right: str = "decoded_only"
) -> DataFrame:
    """Multiset difference of two versions of each row, both carried on one row.

    ``rows`` holds a struct column ``original`` with the first version and the
    ``columns`` of the second. Rows whose versions are equal cancel out and are
    dropped before the shuffle. Each other row is emitted as (+1, first) and
    (-1, second); one grouped sum over all columns (pre-aggregated per task)
    leaves each distinct row's surplus, expanded back into that many rows with
    ``side`` ``left`` (only in the first) or ``right`` (only in the second).
    """
    # The one-element array keeps the expressions behind the second version from being repeated in the filter.
    second = F.explode(F.array(F.struct(*columns))).alias("__second")
    rows = rows.select(original, second).where(~F.col(original).eqNullSafe(F.col("__second")))
    pair = F.array(
        *[
            F.struct(F.lit(sign).alias("__s"), *[F.col(f"{version}.{c}").alias(c) for c in columns])
            for sign, version in ((1, original), (-1, "__second"))
        ]
    )
    signed = rows.select(F.explode(pair).alias("__p")).select("__p.*")
    surplus = signed.groupBy(*columns).agg(F.sum("__s").alias("__n")).where(F.col("__n") != 0)
    side = F.when(F.col("__n") > 0, F.lit(left)).otherwise(F.lit(right))
    counted = surplus.select(side.alias("side"), *columns, F.abs(F.col("__n")).alias("__copies"))
    return replicate(counted, "__copies")


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)


def stage_counts(spark: SparkSession, stages: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """Row and column count of each stage, in the given order.

    ``stages`` holds (stage name, rows, number of columns reported). The row
    counts run as one job over the union of the stages' single-column projections.
    """
    probes = [df.select(F.lit(i).alias("__i")) for i, (_, df, _) in enumerate(stages)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    counts = {r["__i"]: r["n"] for r in union.groupBy("__i").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(name, int(counts.get(i, 0)), int(ncols)) for i, (name, _, ncols) in enumerate(stages)]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


CONCENTRATION_SCHEMA = T.StructType(
    [
        T.StructField("key_column", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("share", T.DoubleType()),
    ]
)


def concentration(df: DataFrame, key_cols: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each key column with their row count and share of all rows.

    Counts are pre-aggregated per task before the shuffle and each column's top
    k is a per-partition top-k, so a value holding most rows costs nothing
    extra; only the k rows per column reach the driver. Null is a value of its
    own; ties go to the smaller value.
    """
    total = df.count()
    rows = []
    for c in key_cols:
        counts = df.groupBy(F.col(c).cast("string").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.desc("n"), F.asc_nulls_first("v")).limit(k).collect()
        rows += [(c, i + 1, r["v"], int(r["n"]), r["n"] / total) for i, r in enumerate(top)]
    return df.sparkSession.createDataFrame(rows, CONCENTRATION_SCHEMA)


def price_coverage(prices_long: DataFrame) -> DataFrame:
    """Per ticker and month: price rows, missing prices and their share.

    Shows where the median imputation carries the trade amounts. One grouped
    aggregation over the long price table, pre-aggregated per task.
    """
    month = F.trunc("date", "month").alias("month")
    counted = prices_long.groupBy("stock_ticker", month).agg(
        F.count(F.lit(1)).alias("price_rows"), F.count_if(F.col("stock_price").isNull()).alias("missing_prices")
    )
    return counted.select(
        "stock_ticker",
        "month",
        F.col("price_rows").cast("bigint").alias("price_rows"),
        F.col("missing_prices").cast("bigint").alias("missing_prices"),
        (F.col("missing_prices") / F.col("price_rows")).cast("double").alias("missing_share"),
    ).orderBy("stock_ticker", "month")
