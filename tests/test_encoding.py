import datetime as dt

from pyspark.sql import functions as F

from tickflow.functions.columns import label_code, ticker_from_code
from tickflow.operators import encoding
from tickflow.schemas import MERGED


def _merged(spark, rows):
    return spark.createDataFrame(rows, MERGED)


def _row(**overrides):
    base = dict(
        transaction_id=1,
        timestamp=dt.date(2024, 1, 2),
        customer_id=7,
        stock_ticker="STK001",
        transaction_type="BUY",
        quantity=10.0,
        average_trade_size=1.5,
        customer_account_type="Retail",
        day_name="Tuesday",
        is_weekend=False,
        is_holiday=False,
        stock_liquidity_tier="Low",
        stock_sector="Energy",
        stock_industry="Oil & Gas",
        stock_price=2.0,
        total_trade_amount=20.0,
    )
    base.update(overrides)
    return tuple(base[f.name] for f in MERGED.fields)


def test_known_rows_round_trip(spark):
    rows = [_row(), _row(transaction_id=2, stock_ticker="STK020", transaction_type="SELL", day_name="Friday",
                     is_holiday=True, stock_sector="Technology", stock_industry="Software")]
    df = _merged(spark, rows)
    decoded = encoding.decode(encoding.encode(df))
    assert df.exceptAll(decoded).count() == 0 and decoded.exceptAll(df).count() == 0


def test_unknown_and_null_values(spark):
    df = _merged(spark, [_row(stock_ticker="stk004", day_name="Saturday", is_weekend=None,
                              transaction_type=None, stock_industry="Mining")])
    enc = encoding.encode(df).first()
    assert enc.stock_ticker == -1 and enc.day_name == -1 and enc.is_weekend == -1
    assert enc.transaction_type_BUY is False and enc.transaction_type_SELL is False
    assert enc.stock_industry_Oil_and_Gas is False
    assert "stock_industry_Asset_Management" in encoding.encode(df).columns
    dec = encoding.decode(encoding.encode(df)).first()
    assert dec.stock_ticker == "-1" and dec.day_name == "-1" and dec.is_weekend is None
    assert dec.transaction_type == "BUY" and dec.stock_industry == "Asset Management"


def test_ticker_codes(spark):
    df = spark.createDataFrame([(0,), (19,), (999,), (-1,), (None,)], "c int")
    got = [r.t for r in df.select(ticker_from_code("c").alias("t")).collect()]
    assert got == ["STK001", "STK020", None, None, None]


def test_label_code_unknown_on_request(spark):
    df = spark.createDataFrame([("Monday",), ("Saturday",), (None,)], "d string")
    minus = [r.c for r in df.select(label_code("d", ["Monday"]).alias("c")).collect()]
    nulls = [r.c for r in df.select(label_code("d", ["Monday"], unknown=None).alias("c")).collect()]
    assert minus == [0, -1, -1] and nulls == [0, None, None]


def test_views_fall_back_per_caller(spark):
    df = _merged(spark, [_row(stock_sector=None, customer_account_type="retail")])
    enc = encoding.encode(df)
    view = encoding.analytics_view(enc).first()
    dash = encoding.dashboard_dataset(enc).first()
    readable = encoding.decode(enc).first()
    assert view.stock_sector == "Other" and view.customer_account_type == "Unknown"
    assert dash.stock_sector == "Unknown" and dash.day_name_str == "Tuesday"
    assert readable.stock_sector == "Consumer" and readable.customer_account_type == "Institutional"


def test_vocabularies(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 3), 5, "Wednesday", " STK001"), (dt.date(2024, 1, 1), 9, "Monday", "STK002"),
         (dt.date(2024, 1, 1), 2, "Monday", "stk001"), (dt.date(2024, 1, 2), 1, None, None)],
        "timestamp date, transaction_id long, day_name string, stock_ticker string",
    )
    days = {r.day_name: r.position for r in encoding.vocabulary_first_seen(df, "day_name", ["timestamp", "transaction_id"]).collect()}
    assert days == {"Monday": 0, "Wednesday": 1}
    tickers = [r.stock_ticker for r in encoding.vocabulary_sorted(df, "stock_ticker").orderBy("position").collect()]
    assert tickers == [" STK001", "STK002", "stk001"]
    lookup = {r.original_column: r.new_columns for r in encoding.one_hot_lookup(
        df.withColumn("transaction_type", F.lit("BUY")).withColumn("customer_account_type", F.lit(None).cast("string"))
        .withColumn("stock_sector", F.col("stock_ticker")).withColumn("stock_industry", F.lit("Oil & Gas"))).collect()}
    assert lookup["stock_sector"] == "stock_sector_ STK001,stock_sector_STK002,stock_sector_stk001"
    assert lookup["customer_account_type"] == "" and lookup["stock_industry"] == "stock_industry_Oil & Gas"


def test_fitted_lookup_codes_any_value(spark):
    """Codes and indicators come from the lookup tables; values without a code, and nulls, give -1."""
    rows = [
        _row(stock_ticker="new", day_name="Sunday", transaction_type="buy", stock_sector="Space, deep"),
        _row(stock_ticker=None, day_name="Monday", transaction_type="BUY", stock_sector=None),
    ]
    df = _merged(spark, rows)
    table = spark.createDataFrame([("stock_ticker", "new", 7), ("day_name", "Sunday", 3)], encoding.LABEL_LOOKUP_SCHEMA)
    names = encoding.indicator_lookup(df)
    encoded = encoding.encode_by_lookup(df, table, names)
    assert encoded.columns[:12] == encoding.encode(df, one_hot={}).columns
    assert set(encoded.columns[12:]) == {r.new_column for r in names.collect()}
    assert {(r.stock_ticker, r.day_name) for r in encoded.collect()} == {(7, 3), (-1, -1)}
    own = {(r["transaction_type_BUY"], r["transaction_type_buy_2"], r["stock_sector_Space, deep"]) for r in encoded.collect()}
    assert own == {(False, True, True), (True, False, False)}


def test_positions_across_many_partitions(spark):
    df = spark.range(5000).selectExpr("cast(id * 7919 % 5000 as string) AS stock_ticker").repartition(13)
    rows = encoding.vocabulary_sorted(df, "stock_ticker").collect()
    assert [r.stock_ticker for r in sorted(rows, key=lambda r: r.position)] == sorted(str(i) for i in range(5000))
    assert sorted(r.position for r in rows) == list(range(5000))
    assert encoding.vocabulary_sorted(df.limit(0), "stock_ticker").count() == 0


def test_first_seen_values_count_a_missing_id_as_the_smallest(spark):
    rows = [("b", 2, 1), ("a", 2, None), ("c", 1, 9), ("c", 3, 0), ("b", 2, 0), (None, 0, 0), ("a", 2, 0), ("d", 2, 0)]
    df = spark.createDataFrame(rows, "day string, at int, id long")
    days = encoding.vocabulary_first_seen(df, "day", ["at", "id"]).orderBy("position").collect()
    assert [r.day for r in days] == ["c", "b", "d", "a"]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    stored = [p for p in plans if "min(id" in p][-1]
    assert "HashAggregate" in stored  # the rows are summed up as they are read, not sorted first
