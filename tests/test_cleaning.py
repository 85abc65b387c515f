import math

import pytest

from tickflow.operators import cleaning


def _one_column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_median_fill_and_profile(spark):
    df = _one_column(spark, [1.0, 2.0, 3.0, 10.0, None])
    medians = cleaning.fit_medians(df, ["x"])
    assert medians == [("x", 2.5)]
    filled = [r.x for r in cleaning.impute(df, medians).collect()]
    assert sorted(filled) == [1.0, 2.0, 2.5, 3.0, 10.0]
    (profile,) = cleaning.iqr_profile(df, ["x"], "t")
    assert (profile.q1, profile.q3) == (1.75, 4.75)
    assert profile.outlier_pct == pytest.approx(20.0)  # 10 is above 9.25; share over all 5 rows


def test_columns_without_nulls_are_not_filled(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 4.0)], "a double, b double")
    assert cleaning.fit_medians(df, ["a", "b"]) == [("b", 4.0)]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    medians = cleaning.fit_medians(df, ["x"])
    assert medians == [("x", None)]
    assert [r.x for r in cleaning.impute(df, medians).collect()] == [None, None]
    (profile,) = cleaning.iqr_profile(df, ["x"], "t")
    assert profile.q1 is None and profile.outlier_pct == 0.0 and profile.transform == "none"


def test_empty_table_profile(spark):
    df = spark.createDataFrame([], "x double")
    (profile,) = cleaning.iqr_profile(df, ["x"], "t")
    assert profile.outlier_pct == 0.0 and profile.transform == "none"


def test_value_on_fence_is_not_an_outlier(spark):
    # q1 = 2, q3 = 4, fences -1 and 7.
    df = _one_column(spark, [1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 5.0, 7.0, -1.0])
    (profile,) = cleaning.iqr_profile(df, ["x"], "t")
    assert (profile.lower_fence, profile.upper_fence) == (-1.0, 7.0)
    assert profile.outliers == 0


def test_exactly_ten_percent_is_not_transformed(spark):
    values = [1.0] * 9 + [1000.0]
    (profile,) = cleaning.iqr_profile(_one_column(spark, values), ["x"], "t")
    assert profile.outliers == 1 and profile.rows == 10
    assert profile.transform == "none"


@pytest.mark.parametrize(
    "extra, rule",
    [([0.0], "ln(x+1)"), ([2.0], "ln(x)"), ([-5.0], "ln(x)")],
)
def test_log_branches(spark, extra, rule):
    values = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 500.0, 900.0] + extra
    df = _one_column(spark, values)
    profiles = cleaning.iqr_profile(df, ["x"], "t")
    assert profiles[0].transform == rule
    out = [r.x for r in cleaning.apply_log_rule(df, profiles).collect()]
    for before, after in zip(values, out):
        if rule == "ln(x+1)":
            assert after == pytest.approx(math.log(before + 1))
        elif before <= 0:
            assert after is None
        else:
            assert after == pytest.approx(math.log(before))


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (None, "")], "a long, b string")
    rows = {(r.column_name): r for r in cleaning.null_profile({"t": df}).collect()}
    assert rows["a"].null_count == 2 and rows["a"].row_count == 3 and rows["a"].has_null
    assert rows["b"].null_count == 1  # empty text is not null
