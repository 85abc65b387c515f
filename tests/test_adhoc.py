import pytest

from tickflow.operators import adhoc


@pytest.fixture
def view(spark):
    df = spark.createDataFrame([(1, True, 2.0), (2, False, 3.0)], "`customer id` long, flag boolean, amount double")
    return adhoc.register(df)


def test_names_and_indicators(view):
    assert view.columns == ["customer_id", "flag", "amount"]
    assert [r.flag for r in view.orderBy("customer_id").collect()] == [1, 0]


def test_read_only_query_runs(spark, view):
    row = adhoc.run_query(spark, "SELECT SUM(amount) AS s FROM full_stocks WHERE flag = 1;").first()
    assert row.s == 2.0


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE full_stocks",
        "WITH x AS (SELECT 1) INSERT INTO full_stocks SELECT * FROM x",
        "SELECT 1; SELECT 2",
        "CREATE TABLE t AS SELECT 1",
        "",
    ],
)
def test_non_queries_are_rejected(spark, view, sql):
    with pytest.raises(adhoc.NotAQuery):
        adhoc.run_query(spark, sql)
    assert spark.catalog.tableExists("full_stocks")
