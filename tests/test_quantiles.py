import math
import random

import numpy as np
import pytest

from tickflow.functions.quantiles import approx_percentiles, exact_percentiles, grouped_percentiles, kth_smallest, order_statistics


def _numpy_percentiles(values, probs):
    clean = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    if not clean:
        return [None] * len(probs)
    return [float(np.percentile(np.array(clean, dtype=float), p * 100)) for p in probs]


def _frame(spark, columns):
    names = list(columns)
    rows = list(zip(*[columns[n] for n in names]))
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


def test_small_example_matches_interpolated_quartiles(spark):
    df = _frame(spark, {"x": [1.0, 2.0, 3.0, 10.0, None]})
    assert exact_percentiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 4.75]


@pytest.mark.parametrize("collect_limit", [5, 50, 100_000])
def test_narrowing_gives_exact_values(spark, collect_limit):
    rng = random.Random(7)
    values = [rng.lognormvariate(0, 2) for _ in range(3000)]
    values += [5.0] * 1200  # one value holding over a quarter of the rows
    values += [None] * 40 + [float("nan")] * 10
    rng.shuffle(values)
    df = _frame(spark, {"x": values}).repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_percentiles(df, ["x"], probs, accuracy=100, collect_limit=collect_limit)["x"]
    want = _numpy_percentiles(values, probs)
    assert got == pytest.approx(want, rel=1e-12)


def test_all_null_and_empty(spark):
    df = _frame(spark, {"a": [None, None], "b": [1.0, 2.0]})
    out = exact_percentiles(df, ["a", "b"], [0.5])
    assert out == {"a": [None], "b": [1.5]}
    empty = df.where("b > 10")
    assert exact_percentiles(empty, ["b"], [0.25])["b"] == [None]


def test_grouped_statistics(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["A", "B", None]), rng.random() * 100) for _ in range(2000)]
    rows += [("C", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = order_statistics(df, ["v"], [0.25, 0.5, 0.75], "g", accuracy=50, collect_limit=40)
    for g in ["A", "B", None]:
        want = _numpy_percentiles([v for k, v in rows if k == g], [0.25, 0.5, 0.75])
        assert got[(g, "v")] == pytest.approx(want, rel=1e-12)
    assert got[("C", "v")] == [None, None, None]


def test_kth_smallest_on_large_integers(spark):
    values = [float(v) for v in random.Random(1).sample(range(2**52), 500)]
    df = spark.createDataFrame([(v,) for v in values], "h double")
    ordered = sorted(values)
    got = kth_smallest(df, "h", [0, 17, 249, 499], collect_limit=20, accuracy=50)
    assert got == {0: ordered[0], 17: ordered[17], 249: ordered[249], 499: ordered[499]}


def test_approx_within_rank_error(spark):
    values = [float(i) for i in range(10_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    q = approx_percentiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    for got, p in zip(q, [0.25, 0.5, 0.75]):
        assert abs(got - p * 9999) <= 0.01 * 10_000


@pytest.mark.parametrize("limit", [1_000_000, 50])
def test_grouped_percentiles_of_many_groups(spark, limit):
    """Groups above the limit are searched, the others aggregated; both are exact."""
    values = {g: [float((i * 37 + g) % 101) for i in range(5 if g else 300)] for g in range(200)}
    df = spark.createDataFrame([(g or None, v) for g, vs in values.items() for v in vs], "g long, v double")
    got = grouped_percentiles(df, "g", "v", [0.25, 0.5], accuracy=100, collect_limit=limit).collect()
    assert len(got) == 200
    for r in got:
        vs = values[r.g or 0]
        assert (r.lo, r.hi) == (min(vs), max(vs)) and r.percentiles == pytest.approx(list(np.percentile(vs, [25, 50])))
