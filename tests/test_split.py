import pytest
from pyspark.sql import functions as F

from tickflow.operators.split import sample_size, split_sample
from tickflow.session import apply_recommended_conf
from tickflow.sources import sinks


@pytest.mark.parametrize("n, m", [(10, 0), (30, 2), (50, 2), (70, 4), (100, 5), (1, 0), (0, 0)])
def test_sample_size_rounds_half_to_even(n, m):
    assert sample_size(n, 0.05) == m


def _rows(spark, n, copies=0):
    rows = [(i, f"v{i % 7}", float(i) / 3) for i in range(n)] + [(999, "same", 1.5)] * copies
    return spark.createDataFrame(rows, "id long, tag string, x double")


def test_split_is_exact_disjoint_and_complete(spark):
    df = _rows(spark, 1000)
    marked = split_sample(df).cache()
    assert marked.count() == 1000
    assert marked.where("streamed").count() == 50
    assert marked.drop("streamed").exceptAll(df).count() == 0 and df.exceptAll(marked.drop("streamed")).count() == 0


def test_split_does_not_depend_on_partitioning(spark):
    df = _rows(spark, 777)
    a = {r.id for r in split_sample(df.repartition(1)).where("streamed").collect()}
    b = {r.id for r in split_sample(df.repartition(13, "tag")).where("streamed").collect()}
    assert a == b and len(a) == sample_size(777, 0.05)


def test_split_with_many_identical_rows_at_the_cut(spark):
    # Half the table is one repeated row, so the cut falls inside its copies.
    df = _rows(spark, 200, copies=200)
    marked = split_sample(df, fraction=0.5)
    assert marked.count() == 400
    assert marked.where("streamed").count() == 200
    counts = marked.groupBy("id", "tag", "x").agg(F.count(F.lit(1)).alias("n")).where("id = 999").first()
    assert counts.n == 200


def test_replicate_spreads_large_counts(spark):
    from tickflow.operators.rows import replicate

    df = spark.createDataFrame([("a", 25), ("b", 0), ("c", 1), ("d", -2)], "k string, n long")
    out = replicate(df, "n", chunk=7)
    assert out.columns == ["k"]
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 25, "c": 1}


def test_shares_are_stored_without_sorting_the_rows(spark, fresh_warehouse):
    apply_recommended_conf(spark)
    folder = sinks.write_table(_rows(spark, 100).withColumn("streamed", F.col("id") < 5), f"{fresh_warehouse}/split", ["streamed"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert folder in plan and "Sort" not in plan
    assert spark.read.parquet(folder).where("streamed = 'true'").count() == 5
