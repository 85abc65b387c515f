"""Cleaning: null profiling, median imputation and the ten-percent IQR log rule.

Fitting reads a few statistics per column in whole-table aggregations and
brings only those numbers to the driver; applying them is a projection with
the numbers as literals, so cleaning never shuffles the data itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.quantiles import approx_percentiles, exact_percentiles, value_counts

OUTLIER_SHARE = 0.10  # a column is log-transformed above this share of outliers
FENCE = 1.5  # IQR multiplier of the fences


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count, row_count, has_null."""
    columns = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"c{i}") for i, c in enumerate(columns)],
    )
    stacked = wide.select(
        F.col("__rows").alias("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("x"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("x.column_name").alias("column_name"),
        F.col("x.null_count").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("x.null_count") > 0).alias("has_null"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every column of every table, one row per (table, column)."""
    parts = [null_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fit_medians(df: DataFrame, columns: list[str], exact: bool = True) -> list[tuple[str, float | None]]:
    """Median of each column holding a null, as (column, median); None for an all-null column."""
    return fit_medians_counted(df, columns, exact)[0]


def fit_medians_counted(
    df: DataFrame, columns: list[str], exact: bool = True
) -> tuple[list[tuple[str, float | None]], dict[str, int]]:
    """``fit_medians`` plus each column's non-null count after filling (all rows once a median exists)."""
    rows, counts = value_counts(df, columns)
    holding = [c for c in columns if counts[c] < rows]
    if not holding:
        return [], counts
    if exact:
        stats = exact_percentiles(df, holding, [0.5], counts={c: counts[c] for c in holding})
    else:
        stats = approx_percentiles(df, holding, [0.5])
    medians = [(c, stats[c][0]) for c in holding]
    filled = {c: (rows if m is not None else counts[c]) for c, m in medians}
    return medians, {c: filled.get(c, counts[c]) for c in columns}


MEDIANS_SCHEMA = T.StructType(
    [T.StructField("imputation_cols", T.StringType()), T.StructField("imputation_values", T.DoubleType())]
)
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("original_value", T.StringType()),
        T.StructField("imputed_value", T.DoubleType()),
    ]
)


def medians_table(spark: SparkSession, medians: list[tuple[str, float | None]]) -> DataFrame:
    """The saved imputation values: (imputation_cols, imputation_values)."""
    return spark.createDataFrame([(c, v) for c, v in medians], MEDIANS_SCHEMA)


def imputation_audit(spark: SparkSession, medians: list[tuple[str, float | None]]) -> DataFrame:
    """Audit of the filling: (column_name, original_value = null, imputed_value)."""
    return spark.createDataFrame([(c, None, v) for c, v in medians], AUDIT_SCHEMA)


def impute(df: DataFrame, medians: list[tuple[str, float | None]]) -> DataFrame:
    """Fill each listed column's nulls with its median; all other cells keep their values."""
    fill = dict(medians)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(fill[c]).cast("double")).alias(c) if c in fill else F.col(c)
            for c in df.columns
        ]
    )


@dataclass
class ColumnProfile:
    """IQR statistics of one column and the log decision taken from them."""

    table_name: str
    column_name: str
    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None
    outliers: int
    rows: int
    has_zero: bool

    @property
    def outlier_pct(self) -> float:
        return 0.0 if self.rows == 0 else 100.0 * self.outliers / self.rows

    @property
    def transform(self) -> str:
        # Compared in integers so that exactly ten percent is not "over".
        if self.outliers * 10 <= self.rows:
            return "none"
        return "ln(x+1)" if self.has_zero else "ln(x)"


def _fences(q1: float | None, q3: float | None) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - FENCE * iqr, q3 + FENCE * iqr


def iqr_profile(
    df: DataFrame, columns: list[str], table_name: str, exact: bool = True, counts: dict[str, int] | None = None
) -> list[ColumnProfile]:
    """Quartiles, fences, outlier count and zero test of each column.

    Quartiles are exact (or approximate with ``exact=False``); the outlier
    count is always exact for the fences reported, and its denominator counts
    every row, nulls included. ``counts`` may give the columns' non-null counts
    when already known, saving one pass.
    """
    if exact:
        if counts is None:
            _, counts = value_counts(df, columns)
        quartiles = exact_percentiles(df, columns, [0.25, 0.75], counts=counts)
    else:
        quartiles = approx_percentiles(df, columns, [0.25, 0.75])
    fences = {c: _fences(*quartiles[c]) for c in columns}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        lo, hi = fences[c]
        if lo is None:
            aggs.append(F.lit(0).alias(f"o{i}"))
        else:
            aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"))
        aggs.append(F.coalesce(F.bool_or(v == 0), F.lit(False)).alias(f"z{i}"))
    row = df.agg(*aggs).first()
    return [
        ColumnProfile(
            table_name,
            c,
            quartiles[c][0],
            quartiles[c][1],
            fences[c][0],
            fences[c][1],
            int(row[f"o{i}"]),
            int(row["rows"]),
            bool(row[f"z{i}"]),
        )
        for i, c in enumerate(columns)
    ]


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
        T.StructField("outlier_pct", T.DoubleType()),
    ]
)
DECISION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("outlier_pct", T.DoubleType()),
        T.StructField("has_zero", T.BooleanType()),
        T.StructField("transform", T.StringType()),
    ]
)


def profile_table(spark: SparkSession, profiles: list[ColumnProfile]) -> DataFrame:
    rows = [
        (p.table_name, p.column_name, p.q1, p.q3, p.lower_fence, p.upper_fence, p.outlier_pct) for p in profiles
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def decision_table(spark: SparkSession, profiles: list[ColumnProfile]) -> DataFrame:
    rows = [(p.table_name, p.column_name, p.outlier_pct, p.has_zero, p.transform) for p in profiles]
    return spark.createDataFrame(rows, DECISION_SCHEMA)


def apply_log_rule(df: DataFrame, profiles: list[ColumnProfile], as_double: list[str] | None = None) -> DataFrame:
    """Replace each column over the outlier share by ln(x + 1) (it holds a 0) or ln(x).

    The log of a non-positive number is null. Columns listed in ``as_double``
    come out as doubles whether transformed or not; other columns pass as they are.
    """
    decided = {p.column_name: p.transform for p in profiles}
    as_double = set(as_double or [])
    out = []
    for c in df.columns:
        v = F.col(c).cast("double") if (c in decided or c in as_double) else F.col(c)
        rule = decided.get(c, "none")
        if rule == "ln(x+1)":
            v = F.log(v + F.lit(1.0))
        elif rule == "ln(x)":
            v = F.log(v)
        out.append(v.alias(c))
    return df.select(*out)
