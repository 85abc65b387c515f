"""Column expressions and a reshaping shared by the batch and streaming jobs.

All are built from Spark's native functions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.schemas import ALL_DAYS

# Exact money arithmetic: amounts are rounded to 6 decimals, summed exactly
# and only then rounded to cents.
MONEY_SCALE = "decimal(28,6)"
CENTS = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_code(c: str | Column, vocabulary: list[str], unknown: int | None = -1) -> Column:
    """0-based position of the value in ``vocabulary``; other values and null give ``unknown``."""
    position = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), col(c))
    code = (position - 1).cast("int")
    known = col(c).isNotNull() & (position > 0)
    if unknown is None:
        return F.when(known, code)
    return F.when(known, code).otherwise(F.lit(unknown)).cast("int")


def flag_code(c: str | Column) -> Column:
    """Boolean as 0/1; null gives -1."""
    return F.when(col(c), F.lit(1)).when(~col(c), F.lit(0)).otherwise(F.lit(-1)).cast("int")


def indicator(c: str | Column, value: str) -> Column:
    """True exactly when the value equals ``value``; null gives false."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def indicator_name(column: str, value: str) -> str:
    """Name of the one-hot column for ``value``: spaces become '_' and '&' becomes 'and'."""
    return f"{column}_{value}".replace("&", "and").replace(" ", "_")


def first_true(indicators: list[tuple[Column, str]], default: str | None) -> Column:
    """Category of the first true indicator, in the given order, else ``default``."""
    return F.coalesce(*[F.when(ind, F.lit(v)) for ind, v in indicators], F.lit(default))


def ticker_from_code(c: str | Column, count: int = 20) -> Column:
    """Code 0..count-1 gives 'STK' and code + 1 padded to three digits; other codes give null."""
    return F.get(F.array(*[F.lit(f"STK{i + 1:03d}") for i in range(count)]), col(c))


def label_from_code(c: str | Column, vocabulary: list[str]) -> Column:
    """Inverse of ``label_code``: a known code gives its value, any other code its decimal text."""
    code = col(c)
    return F.coalesce(F.get(F.array(*[F.lit(v) for v in vocabulary]), code), code.cast("string"))


def weekday_from_code(c: str | Column) -> Column:
    """0..6 give Monday..Sunday; other codes, and text that is not a number, give null."""
    return F.get(F.array(*[F.lit(d) for d in ALL_DAYS]), col(c).try_cast("int"))


def flag_from_code(c: str | Column, strict: bool) -> Column:
    """1 is true. With ``strict``, 0 is false and other codes null; without, all else is false."""
    code = col(c)
    if strict:
        return F.when(code == 1, F.lit(True)).when(code == 0, F.lit(False))
    return F.coalesce(code == 1, F.lit(False))


def truthy(c: str | Column) -> Column:
    """1, true or any-case 'true' text is true; everything else, null included, is false."""
    text = F.lower(F.trim(col(c).cast("string")))
    return F.coalesce(text.isin("true", "1", "1.0"), F.lit(False))


def size_tier(quantity: str | Column) -> Column:
    """Trade size: over 5000 'High', over 1000 'Medium', otherwise (null too) 'Low'."""
    q = col(quantity)
    return F.when(q > 5000, F.lit("High")).when(q > 1000, F.lit("Medium")).otherwise(F.lit("Low"))


def day_type(is_holiday: str | Column) -> Column:
    """'Holiday' when the flag is truthy (true, 1 or 'true' in any case), else 'Regular Day'."""
    return F.when(truthy(is_holiday), F.lit("Holiday")).otherwise(F.lit("Regular Day"))


def exact_money(c: str | Column) -> Column:
    """Amount rounded half up to 6 decimals as an exact decimal; NaN and null give null."""
    v = col(c)
    return F.when(~F.isnan(v), v).cast(MONEY_SCALE)


def sum_to_cents(c: str | Column) -> Column:
    """Exact sum of the 6-decimal amounts, rounded half away from zero to two decimals."""
    return F.round(F.sum(exact_money(c)), 2).cast(CENTS)


def sum_or_zero(c: str | Column) -> Column:
    """Sum ignoring nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def long_measures(df: DataFrame, keys: int) -> DataFrame:
    """(group1, group2, measure, value): one row per row and column after the first ``keys`` (one or two) columns."""
    names = [F.col(f"`{c}`") for c in df.columns]
    second = names[1].cast("string") if keys > 1 else F.lit(None).cast("string")
    measures = [
        F.struct(F.lit(c).alias("measure"), x.cast("double").alias("value"))
        for c, x in zip(df.columns[keys:], names[keys:], strict=True)
    ]
    long = df.select(names[0].cast("string").alias("group1"), second.alias("group2"), F.explode(F.array(*measures)).alias("m"))
    return long.select("group1", "group2", "m.*")
