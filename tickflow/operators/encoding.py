"""Categorical encoding and decoding of merged trades.

Fitting produces small lookup tables (vocabularies, indicator names, value to
code pairs) from aggregations; encoding and decoding are pure projections
over those lookups, so the batch job and the stream consumer share them and a
row encodes the same way wherever it is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.columns import (
    first_true,
    flag_code,
    flag_from_code,
    indicator,
    indicator_name,
    label_code,
    label_from_code,
    ticker_from_code,
    weekday_from_code,
)
from tickflow.operators.rows import with_position
from tickflow.operators.star import broadcast_if_bounded
from tickflow.schemas import FLAG_COLUMNS, LABEL_VOCABULARIES, MERGED_COLUMNS, ONE_HOT_VOCABULARIES

# Columns an encoded row keeps as they are, before and after the label codes.
_PASS_THROUGH = ["transaction_id", "timestamp", "customer_id"]


def encoded_columns(one_hot: dict[str, list[str]] = ONE_HOT_VOCABULARIES) -> list[str]:
    """Column order of the encoded table for the given one-hot vocabularies."""
    base = [
        "transaction_id",
        "timestamp",
        "customer_id",
        "stock_ticker",
        "quantity",
        "average_trade_size",
        "day_name",
        "is_weekend",
        "is_holiday",
        "stock_liquidity_tier",
        "stock_price",
        "total_trade_amount",
    ]
    return base + [indicator_name(c, v) for c, vocab in one_hot.items() for v in vocab]


def encode(
    df: DataFrame,
    labels: dict[str, list[str]] = LABEL_VOCABULARIES,
    one_hot: dict[str, list[str]] = ONE_HOT_VOCABULARIES,
    unknown: int | None = -1,
) -> DataFrame:
    """Encode merged rows with saved vocabularies: one output row per input row.

    Label columns become their 0-based vocabulary position (``unknown`` for any
    other value or null), flags become 0/1 (-1 for null), and each one-hot
    column is replaced by one boolean per vocabulary value, all false for an
    unknown or null value. Extra input columns (such as a message offset) are
    kept in front.
    """
    extra = [c for c in df.columns if c not in MERGED_COLUMNS]
    out = [F.col(c) for c in extra] + [F.col(c) for c in _PASS_THROUGH]
    out += [
        label_code("stock_ticker", labels["stock_ticker"], unknown).alias("stock_ticker"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("average_trade_size").cast("double").alias("average_trade_size"),
        label_code("day_name", labels["day_name"], unknown).alias("day_name"),
    ]
    out += [flag_code(c).alias(c) for c in FLAG_COLUMNS]
    out += [
        F.col("stock_liquidity_tier"),
        F.col("stock_price").cast("double").alias("stock_price"),
        F.col("total_trade_amount").cast("double").alias("total_trade_amount"),
    ]
    out += [indicator(c, v).alias(indicator_name(c, v)) for c, vocab in one_hot.items() for v in vocab]
    return df.select(*out)


def encode_by_lookup(df: DataFrame, label_table: DataFrame, indicator_table: DataFrame) -> DataFrame:
    """``encode`` with the codes and indicator columns of fitted lookup tables.

    ``label_table`` has (column_name, original_value, encoded_value), each value once per column; other values give
    -1. It may have any size and is joined, by broadcast while its row count allows. ``indicator_table`` comes from
    ``indicator_lookup`` and has one row for each indicator column.
    """
    names = indicator_table.orderBy("original_column", "original_value").collect()
    order = list(ONE_HOT_VOCABULARIES)
    names.sort(key=lambda r: order.index(r["original_column"]))
    flags = [F.coalesce(F.col(r["original_column"]) == F.lit(r["original_value"]), F.lit(False)).alias(r["new_column"]) for r in names]
    df = df.withColumn("__indicators", F.struct(F.lit(True), *flags))
    columns = list(LABEL_VOCABULARIES)
    for c in columns:
        codes = label_table.where(F.col("column_name") == c)
        codes = codes.select(F.col("original_value").alias("__value"), F.col("encoded_value").alias(f"__{c}"))
        df = df.join(broadcast_if_bounded(codes), F.col(c) == F.col("__value"), "left").drop("__value")
    fitted = {c: F.coalesce(F.col(f"__{c}"), F.lit(-1)) for c in columns}
    encoded = encode(df, one_hot={}).withColumns(fitted).drop(*[f"__{c}" for c in columns])
    kept = [c for c in encoded.columns if c != "__indicators"]
    return encoded.select(*kept, *[F.col("__indicators")[r["new_column"]].alias(r["new_column"]) for r in names])


def _one_hot_value(column: str, default: str | None, one_hot: dict[str, list[str]]):
    vocab = one_hot[column]
    return first_true([(F.col(indicator_name(column, v)), v) for v in vocab], default)


def analytics_view(encoded: DataFrame, one_hot: dict[str, list[str]] = ONE_HOT_VOCABULARIES) -> DataFrame:
    """Partly decoded relation read by the ten analytical queries.

    Ticker codes become tickers (unknown codes null); type and account fall back
    to 'Unknown' and sector to 'Other'; day and flags stay integer codes.
    """
    return encoded.select(
        "transaction_id",
        "timestamp",
        "customer_id",
        ticker_from_code("stock_ticker").alias("stock_ticker"),
        _one_hot_value("transaction_type", "Unknown", one_hot).alias("transaction_type"),
        _one_hot_value("customer_account_type", "Unknown", one_hot).alias("customer_account_type"),
        _one_hot_value("stock_sector", "Other", one_hot).alias("stock_sector"),
        "stock_liquidity_tier",
        "day_name",
        "is_weekend",
        "is_holiday",
        "quantity",
        "stock_price",
        "total_trade_amount",
    )


def dashboard_dataset(encoded: DataFrame, one_hot: dict[str, list[str]] = ONE_HOT_VOCABULARIES) -> DataFrame:
    """Readable columns every dashboard chart reads.

    Categories fall back to 'Unknown'; the day keeps its code and gains its name;
    flags are true exactly when their code is 1.
    """
    return encoded.select(
        "transaction_id",
        "timestamp",
        "customer_id",
        ticker_from_code("stock_ticker").alias("stock_ticker"),
        _one_hot_value("transaction_type", "Unknown", one_hot).alias("transaction_type"),
        _one_hot_value("customer_account_type", "Unknown", one_hot).alias("customer_account_type"),
        _one_hot_value("stock_sector", "Unknown", one_hot).alias("stock_sector"),
        "stock_liquidity_tier",
        "quantity",
        "stock_price",
        "total_trade_amount",
        "day_name",
        weekday_from_code("day_name").alias("day_name_str"),
        flag_from_code("is_weekend", strict=False).alias("is_weekend"),
        flag_from_code("is_holiday", strict=False).alias("is_holiday"),
    )


def decode(
    encoded: DataFrame,
    labels: dict[str, list[str]] = LABEL_VOCABULARIES,
    one_hot: dict[str, list[str]] = ONE_HOT_VOCABULARIES,
) -> DataFrame:
    """Full inverse of ``encode``: the readable 16 merged columns.

    Label codes map back to their values (any other code to its decimal text),
    flag codes 0/1 to false/true (others null), and each one-hot group to its
    first true category, else the group's first category. Columns that are not
    part of the encoded table are kept in front.
    """
    firsts = {c: vocab[0] for c, vocab in one_hot.items()}
    extra = [c for c in encoded.columns if c not in encoded_columns(one_hot)]
    exprs = {
        "stock_ticker": label_from_code("stock_ticker", labels["stock_ticker"]),
        "day_name": label_from_code("day_name", labels["day_name"]),
        "is_weekend": flag_from_code("is_weekend", strict=True),
        "is_holiday": flag_from_code("is_holiday", strict=True),
    }
    for c in one_hot:
        exprs[c] = _one_hot_value(c, firsts[c], one_hot)
    return encoded.select(*extra, *[(exprs[c] if c in exprs else F.col(c)).alias(c) for c in MERGED_COLUMNS])


# ---------------------------------------------------------------------------
# Fitting the lookups


def vocabulary_first_seen(df: DataFrame, column: str, order_by: list[str]) -> DataFrame:
    """Distinct non-null values in order of their earliest row: (value, position).

    Each value's earliest row is found by a min aggregation (pre-aggregated per partition). Its first step takes the
    smallest last column for each combination of the others, as Spark sorts all rows to find the smallest struct.
    """
    *leading, last = order_by
    lowest = F.when(F.count_if(F.col(last).isNull()) == 0, F.min(last)).alias(last)
    lowest = df.where(F.col(column).isNotNull()).groupBy(column, *leading).agg(lowest)
    first = lowest.groupBy(column).agg(F.min(F.struct(*order_by)).alias("__first"))
    order = [F.asc_nulls_last(f"__first.{c}") for c in order_by] + [F.asc(column)]
    return with_position(first, order).select(column, "position")


def vocabulary_sorted(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values in ascending code-point order: (value, position)."""
    distinct = df.where(F.col(column).isNotNull()).select(column).distinct()
    return with_position(distinct, [F.asc(column)])


def one_hot_lookup(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per one-hot source column, the comma-joined indicator names fitting would create.

    Names are ``column + '_' + value`` for every distinct non-null value as
    stored, in ascending code-point order of the value.
    """
    columns = columns or list(ONE_HOT_VOCABULARIES)
    parts = []
    for c in columns:
        values = df.where(F.col(c).isNotNull()).select(F.col(c).alias("v")).distinct()
        parts.append(
            values.agg(
                F.lit(c).alias("original_column"),
                F.coalesce(
                    F.array_join(
                        F.transform(F.sort_array(F.collect_list("v")), lambda v: F.concat(F.lit(c + "_"), v)), ","
                    ),
                    F.lit(""),
                ).alias("new_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_lookup(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The indicator column of every value that the one-hot columns hold: (original_column, original_value, new_column).

    A column is named ``column + '_' + value``, with the value exactly as stored. Where two names differ in case only,
    which a table can't hold, the later one in code-point order gets a number. Each value becomes a column, so the
    values are few enough to be named in one place.
    """
    columns = columns or list(ONE_HOT_VOCABULARIES)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    found = df.select(pairs.alias("x")).select("x.*").where("value IS NOT NULL").distinct().orderBy("column", "value")
    rows, taken = [], set()
    for column, value in found.collect():
        name, n = f"{column}_{value}", 1
        while name.lower() in taken:
            n += 1
            name = f"{column}_{value}_{n}"
        taken.add(name.lower())
        rows.append((column, value, name))
    return df.sparkSession.createDataFrame(rows, "original_column string, original_value string, new_column string")


LABEL_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("original_value", T.StringType()),
        T.StructField("encoded_value", T.IntegerType()),
    ]
)


def label_lookup(spark: SparkSession, days: DataFrame, tickers: DataFrame) -> DataFrame:
    """Value-to-code pairs of the four label columns from the fitted vocabularies."""
    flags = spark.createDataFrame(
        [(c, "False", 0) for c in FLAG_COLUMNS] + [(c, "True", 1) for c in FLAG_COLUMNS], LABEL_LOOKUP_SCHEMA
    )
    return (
        days.select(F.lit("day_name").alias("column_name"), F.col("day_name").alias("original_value"),
                    F.col("position").alias("encoded_value"))
        .unionByName(
            tickers.select(F.lit("stock_ticker").alias("column_name"), F.col("stock_ticker").alias("original_value"),
                           F.col("position").alias("encoded_value"))
        )
        .unionByName(flags)
    )


def vocabularies_from_lookups(label_table: DataFrame, one_hot_table: DataFrame) -> tuple[dict, dict]:
    """Label and one-hot vocabularies read back from stored lookup tables.

    ``label_table`` has (column_name, original_value, encoded_value) and
    ``one_hot_table`` (original_column, new_columns). Label values are ordered by
    code; indicator names lose their ``<column>_`` prefix. The vocabularies become
    part of the query text, so this is for lookups of a few thousand values; use
    ``encode_by_lookup`` for larger ones.
    """
    labels: dict[str, list[str]] = {}
    for r in sorted(label_table.collect(), key=lambda r: (r["column_name"], r["encoded_value"])):
        if r["column_name"] not in FLAG_COLUMNS:
            labels.setdefault(r["column_name"], []).append(r["original_value"])
    one_hot: dict[str, list[str]] = {}
    for r in one_hot_table.collect():
        prefix = r["original_column"] + "_"
        names = [n for n in (r["new_columns"] or "").split(",") if n]
        one_hot[r["original_column"]] = [n[len(prefix):] if n.startswith(prefix) else n for n in names]
    return labels, one_hot
