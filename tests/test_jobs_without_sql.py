"""Jobs whose result has no single SQL statement: checked by their laws or by brute force."""

import json
import math
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.operators import dashboard, encoding
from tickflow.operators.split import sample_size
from tickflow.plans import feed_jobs as FJ
from tickflow.plans import jobs as J
from tickflow.plans import stages
from tickflow.schemas import MERGED, MERGED_COLUMNS, ONE_HOT_VOCABULARIES, TICKERS
from tickflow.sources import sinks


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def warehouse(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.tickflow.warehouse", folder)
    yield folder
    spark.conf.unset("spark.tickflow.warehouse")


def _multiset_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _share(spark, source_dir, streamed):
    return FJ._read_split(spark, source_dir).where(F.col("streamed") == streamed).drop("streamed")


def test_split_is_exact_complete_and_reproducible(spark, odd_dir, warehouse):
    merged = stages.merged_trades(spark, odd_dir)
    n = merged.count()
    first = FJ.split_for_stream(spark, odd_dir)
    assert first.where("streamed").count() == sample_size(n, 0.05)
    assert _multiset_equal(first.drop("streamed"), merged)
    batch = _share(spark, odd_dir, False)
    assert batch.count() == n - sample_size(n, 0.05)
    # A rerun leaves the result returned before readable.
    second = FJ.split_for_stream(spark, odd_dir).where("streamed")
    assert _multiset_equal(first.where("streamed"), second)


def test_replay_parses_back_to_the_streamed_rows(spark, odd_dir, warehouse):
    published = FJ.publish_trade_replay(spark, odd_dir)
    streamed = _share(spark, odd_dir, True)
    rows = published.collect()
    markers = [r for r in rows if r.value == '"EOS"']
    assert len(markers) == 1 and markers[0].seq == max(r.seq for r in rows)
    assert len(rows) == streamed.count() + 1
    parsed = (
        published.where(F.col("value") != '"EOS"')
        .select(F.from_json("value", MERGED.simpleString().replace("struct<", "struct<", 1)).alias("m"))
        .select("m.*")
    )
    assert _multiset_equal(parsed.select(*MERGED_COLUMNS), streamed)
    sample = json.loads(rows[0].value if rows[0].value != '"EOS"' else rows[1].value)
    assert list(sample) == MERGED_COLUMNS


def test_encoded_trades_decode_by_their_stored_lookup(spark, odd_dir, warehouse):
    encoded = FJ.encode_trades(spark, odd_dir)
    batch = _share(spark, odd_dir, False)
    labels = sinks.read_current(spark, FJ._out(spark, odd_dir, "lookups/labels")).collect()
    codes = {(r.column_name, r.encoded_value): r.original_value for r in labels}
    for column in ("day_name", "stock_ticker"):
        counts = {codes.get((column, r[column])): r["count"] for r in encoded.groupBy(column).count().collect()}
        assert counts == {r[column]: r["count"] for r in batch.groupBy(column).count().collect()}
    names = sinks.read_current(spark, FJ._out(spark, odd_dir, "lookups/one_hot")).collect()
    assert {r.new_column for r in names} == set(encoded.columns[12:])
    for column in ONE_HOT_VOCABULARIES:
        own = [r for r in names if r.original_column == column]
        set_flags = encoded.agg(*[F.count_if(F.col(f"`{r.new_column}`")).alias(str(i)) for i, r in enumerate(own)]).first()
        want = {r[column]: r["count"] for r in batch.where(F.col(column).isNotNull()).groupBy(column).count().collect()}
        assert {r.original_value: set_flags[i] for i, r in enumerate(own)} == want
    measures = ["transaction_id", "timestamp", "customer_id", "total_trade_amount"]
    assert _multiset_equal(encoded.select(*measures), encoding.encode(batch).select(*measures))


def test_changed_inputs_are_noticed(spark, odd_dir, warehouse, tmp_path):
    """A stored table is used again only while every input file is the same."""
    copy = tmp_path / "inputs"
    copy.mkdir()  # not copied as a whole, since the copy of a read-only folder is read-only
    for file in os.listdir(odd_dir):
        shutil.copyfile(os.path.join(odd_dir, file), copy / file)
    copy = str(copy)
    J.build_merged_trades(spark, copy)
    path = FJ._out(spark, copy, "merged_trades")
    assert stages.stored_if_current(spark, copy, path) is not None
    customers = spark.read.parquet(f"{odd_dir}/dim_customer.parquet").withColumn("account_type", F.lit("Retail"))
    customers.write.mode("overwrite").parquet(f"{copy}/changed.parquet")
    os.rename(f"{copy}/dim_customer.parquet", f"{copy}/earlier.parquet")
    os.rename(f"{copy}/changed.parquet", f"{copy}/dim_customer.parquet")
    assert stages.stored_if_current(spark, copy, path) is None
    groups = {r.customer_account_type for r in J.avg_amount_by_account(spark, copy).collect()}
    assert groups <= {"Retail", "Unknown"}


def _percentile_bounds(values, p):
    arr = np.sort(np.array(values, dtype=float))
    return np.percentile(arr, max(0, p - 1)), np.percentile(arr, min(100, p + 1))


def test_approx_median_fit_within_one_percent_rank(spark, odd_dir, warehouse):
    prices = spark.read.parquet(f"{odd_dir}/daily_trade_prices.parquet").toPandas()
    for row in J.approx_median_fit(spark, odd_dir).collect():
        values = [v for v in prices[row.imputation_cols] if v is not None and not math.isnan(v)]
        lo, hi = _percentile_bounds(values, 50)
        assert lo <= row.imputation_values <= hi


def test_approx_profile_fences_follow_reported_quartiles(spark, odd_dir, warehouse):
    trades = spark.read.parquet(f"{odd_dir}/trades.parquet").toPandas()
    rows = {r.column_name: r for r in J.approx_iqr_outlier_profile(spark, odd_dir).collect()}
    assert set(rows) == set(TICKERS) | {"quantity", "average_trade_size", "cumulative_portfolio_value"}
    for column in ("quantity", "average_trade_size", "cumulative_portfolio_value"):
        r = rows[column]
        values = [float(v) for v in trades[column] if v is not None and not math.isnan(v)]
        assert _percentile_bounds(values, 25)[0] <= r.q1 <= _percentile_bounds(values, 25)[1]
        assert _percentile_bounds(values, 75)[0] <= r.q3 <= _percentile_bounds(values, 75)[1]
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        outside = sum(1 for v in values if v < r.lower_fence or v > r.upper_fence)
        assert r.outlier_pct == pytest.approx(100.0 * outside / len(trades))


def test_approx_amount_distribution_within_one_percent_rank(spark, odd_dir, warehouse):
    data = J.dashboard_dataset(spark, odd_dir).select("customer_account_type", "total_trade_amount").toPandas()
    for r in J.approx_amount_distribution(spark, odd_dir).collect():
        values = [v for v in data[data.customer_account_type == r.customer_account_type].total_trade_amount
                  if v is not None and not math.isnan(v)]
        if not values:
            assert r.median_amount is None
            continue
        assert r.min_amount == min(values) and r.max_amount == max(values)
        for got, p in ((r.q1_amount, 25), (r.median_amount, 50), (r.q3_amount, 75)):
            lo, hi = _percentile_bounds(values, p)
            assert lo <= got <= hi


def test_adhoc_sql_runs_a_caller_question(spark, odd_dir, warehouse):
    out = FJ.adhoc_sql(spark, odd_dir, "SELECT COUNT(*) AS n FROM full_stocks WHERE stock_ticker = 0")
    assert out.first().n == FJ.final_encoded_table(spark, odd_dir).where("stock_ticker = 0").count()


def test_daily_run_reports_each_stage(spark, odd_dir, warehouse):
    counts = {r.stage: (r.row_count, r.column_count) for r in FJ.daily_trade_run(spark, odd_dir).collect()}
    merged = stages.merged_trades(spark, odd_dir).count()
    assert counts["merged"] == (merged, 16) and counts["encoded"] == (merged, 29)
    assert counts["final"][0] == merged + counts["stream"][0]


def test_live_monitors_refresh_their_tables(spark, odd_dir, warehouse):
    running = FJ.start_monitors(spark, odd_dir, interval="1 second")
    try:
        for query in running.values():
            query.processAllAvailable()
    finally:
        for query in running.values():
            query.stop()
    base = FJ._out(spark, odd_dir, "stream")
    tiers = {r.Tier: r.Count for r in sinks.read_current(spark, f"{base}/monitors/trade_size_tiers").collect()}
    assert tiers == {r.Tier: r.Count for r in FJ.stream_trade_size_tiers(spark, odd_dir).collect()}
    live = [r.msg_offset for r in spark.read.parquet(f"{base}/live_latest").collect()]
    assert len(live) > 0


def test_merged_table_is_the_same_when_nothing_is_broadcast(spark, odd_dir, warehouse):
    from tickflow.operators import star

    raw = stages.load_raw(spark, odd_dir)
    cleaned = stages.clean(raw)
    shuffled = star.integrate_trades(cleaned.trades, raw.customers, raw.dates, raw.stocks, cleaned.prices,
                                     broadcast_max_rows=0)
    assert _multiset_equal(shuffled, stages.merged_trades(spark, odd_dir))


@pytest.mark.parametrize("feed_filter", ["false", "value LIKE '{%}'"], ids=["empty_feed", "clean_feed"])
def test_stream_jobs_with_empty_or_clean_feed(spark, data_dir, feed_filter):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    small = os.path.join(data_dir, "sf0.001")
    for table in ["trades", "dim_customer", "dim_date", "dim_stock", "daily_trade_prices", "trade_feed"]:
        df = spark.read.parquet(f"{small}/{table}.parquet")
        if table == "trade_feed":
            df = df.where(feed_filter).where(F.col("value").endswith("}"))
        df.write.parquet(f"{source}/{table}.parquet")
    previous = spark.conf.get("spark.tickflow.warehouse", None)
    spark.conf.set("spark.tickflow.warehouse", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        messages = spark.read.parquet(f"{source}/trade_feed.parquet").count()
        assert FJ.consume_feed_encode(spark, source).count() == messages
        assert FJ.feed_parse_errors(spark, source).count() == 0
        assert FJ.stream_dedup_trades(spark, source).count() <= messages
        assert FJ.stream_filtered_count(spark, source).count() == 1
        assert FJ.stream_latest_trades(spark, source).count() == min(100, messages)
    finally:
        if previous:
            spark.conf.set("spark.tickflow.warehouse", previous)
        else:
            spark.conf.unset("spark.tickflow.warehouse")


def test_charts_of_a_selection(spark, odd_dir, warehouse):
    """Each chart has the rows of its own function over the selected trades; an empty selection has none."""
    selection = {"tickers": ["STK001", "STK002"], "start": "2024-01-01", "end": "2024-12-31"}
    found = J.dashboard_for_selection(spark, odd_dir, selection).collect()
    rows = dashboard.filter_trades(J.dashboard_dataset(spark, odd_dir), **selection)
    for name, (chart, keys) in dashboard.CHARTS.items():
        if name == "trade_size_tiers":
            continue
        want = {}
        for r in chart(rows).collect():
            groups = [None if x is None else str(x) for x in r[:keys]] + [None] * (2 - keys)
            want |= {(*groups, c): v for c, v in zip(r.__fields__[keys:], r[keys:])}
        got = {(r.group1, r.group2, r.measure): r.value for r in found if r.chart == name}
        assert got.keys() == want.keys() and all(v == pytest.approx(want[k]) for k, v in got.items()), name
    assert sinks.read_current(spark, FJ._out(spark, odd_dir, "selection/latest_trades")).count() <= 100
    assert J.dashboard_for_selection(spark, odd_dir, selection | {"tickers": ["none"]}).count() == 0


def test_failing_statement_is_named(spark, odd_dir, warehouse):
    with pytest.raises(Exception, match="second"):
        J.named_sql_batch(spark, odd_dir, {"first": "SELECT 1 AS a, 2 AS b", "second": "SELECT nothing FROM transactions"})


def test_live_table_keeps_rows_and_history(spark, odd_dir, warehouse):
    first = FJ.stream_final_table(spark, odd_dir)
    n = first.count()
    assert FJ.stream_final_table(spark, odd_dir).count() == n == FJ.read_live_table(spark, odd_dir).count()
    assert first.where("source = 'history' AND msg_offset IS NOT NULL").count() == 0


def test_database_tables_are_replaced_and_read_back(spark, odd_dir, warehouse, monkeypatch):
    """A stand-in keeps the tables that would go to the database."""
    tables = {}
    monkeypatch.setattr(sinks, "jdbc_options", lambda *_: {"url": "stand-in"})
    monkeypatch.setattr(sinks, "replace_jdbc_table", lambda df, table, options: tables.update({table: df}))
    monkeypatch.setattr(sinks, "read_jdbc_table", lambda spark, table, options: tables[table])
    stream = FJ.consume_feed_encode(spark, odd_dir)
    assert tables["stockanalytics_encoded"].where("source = 'stream'").count() == stream.count()
    options = J.filter_options(spark, odd_dir).where("option_type = 'sector'").count()
    assert options == tables["avg_price_by_sector"].count()
