"""Every job that has a DuckDB statement of its result is compared with it.

The jobs run on the small dirty tables (nulls, repeated rows and keys) and
the statements run in DuckDB over the same files. Rows are compared as
multisets; doubles with a relative tolerance, since sums of doubles depend on
their order.
"""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tickflow.plans import expected_sql as X
from tickflow.plans import feed_jobs as FJ
from tickflow.plans import jobs as J
from tickflow.plans import trade_jobs as TJ
from tickflow.plans import trade_sql as TX

CASES = {
    "price_comovement": (TJ.price_comovement, TX.PRICE_COMOVEMENT_SQL),
    "trading_sessions": (FJ.trading_sessions, TX.TRADING_SESSIONS_SQL),
    "amount_by_combination": (J.amount_by_combination, TX.AMOUNT_BY_COMBINATION_SQL),
    "running_positions": (TJ.running_positions, TX.RUNNING_POSITIONS_SQL),
    "feed_previous_trades": (TJ.feed_previous_trades, TX.FEED_PREVIOUS_TRADES_SQL),
    "realized_gains": (TJ.realized_gains, TX.REALIZED_GAINS_SQL),
    "portfolio_value_at_risk": (TJ.portfolio_value_at_risk, TX.PORTFOLIO_VALUE_AT_RISK_SQL),
    "repair_trades": (TJ.repair_trades, TX.REPAIR_TRADES_SQL),
    "stream_quick_resales": (FJ.stream_quick_resales, TX.STREAM_QUICK_RESALES_SQL),
    "null_profile": (J.null_profile, X.NULL_PROFILE_SQL),
    "median_fit": (J.median_fit, X.MEDIAN_FIT_SQL),
    "imputation_lookup": (J.imputation_lookup, X.IMPUTATION_LOOKUP_SQL),
    "clean_prices": (J.clean_prices, X.CLEAN_PRICES_SQL),
    "log_outlier_prices": (J.log_outlier_prices, X.LOG_OUTLIER_PRICES_SQL),
    "log_outlier_trades": (J.log_outlier_trades, X.LOG_OUTLIER_TRADES_SQL),
    "iqr_outlier_profile": (J.iqr_outlier_profile, X.IQR_OUTLIER_PROFILE_SQL),
    "log_transform_decisions": (J.log_transform_decisions, X.LOG_TRANSFORM_DECISIONS_SQL),
    "unpivot_prices": (J.unpivot_prices, X.UNPIVOT_PRICES_SQL),
    "join_coverage": (J.join_coverage, X.JOIN_COVERAGE_SQL),
    "build_merged_trades": (J.build_merged_trades, X.MERGED_TRADES_SQL),
    "encode_with_saved_lookups": (J.encode_with_saved_lookups, X.ENCODE_WITH_SAVED_LOOKUPS_SQL),
    "analytics_view": (J.analytics_view, X.ANALYTICS_VIEW_SQL),
    "dashboard_dataset": (J.dashboard_dataset, X.DASHBOARD_DATASET_SQL),
    "prepare_visualization": (J.prepare_visualization, X.PREPARE_VISUALIZATION_SQL),
    "volume_by_ticker": (J.volume_by_ticker, X.VOLUME_BY_TICKER_SQL),
    "avg_price_by_sector": (J.avg_price_by_sector, X.AVG_PRICE_BY_SECTOR_SQL),
    "weekend_buy_sell": (J.weekend_buy_sell, X.WEEKEND_BUY_SELL_SQL),
    "active_customers": (J.active_customers, X.ACTIVE_CUSTOMERS_SQL),
    "amount_by_weekday": (J.amount_by_weekday, X.AMOUNT_BY_WEEKDAY_SQL),
    "top_tickers": (J.top_tickers, X.TOP_TICKERS_SQL),
    "avg_amount_by_account": (J.avg_amount_by_account, X.AVG_AMOUNT_BY_ACCOUNT_SQL),
    "count_by_holiday": (J.count_by_holiday, X.COUNT_BY_HOLIDAY_SQL),
    "weekend_volume_by_sector": (J.weekend_volume_by_sector, X.WEEKEND_VOLUME_BY_SECTOR_SQL),
    "amount_by_tier_and_type": (J.amount_by_tier_and_type, X.AMOUNT_BY_TIER_AND_TYPE_SQL),
    "publish_analytics": (J.publish_analytics, X.PUBLISH_ANALYTICS_SQL),
    "amount_by_ticker": (J.amount_by_ticker, X.AMOUNT_BY_TICKER_SQL),
    "sector_price": (J.sector_price, X.SECTOR_PRICE_SQL),
    "buy_sell_counts": (J.buy_sell_counts, X.BUY_SELL_COUNTS_SQL),
    "activity_by_weekday": (J.activity_by_weekday, X.ACTIVITY_BY_WEEKDAY_SQL),
    "trades_per_customer": (J.trades_per_customer, X.TRADES_PER_CUSTOMER_SQL),
    "top_customers": (J.top_customers, X.TOP_CUSTOMERS_SQL),
    "sector_price_by_type": (J.sector_price_by_type, X.SECTOR_PRICE_BY_TYPE_SQL),
    "holiday_avg_amount": (J.holiday_avg_amount, X.HOLIDAY_AVG_AMOUNT_SQL),
    "holiday_amount_share": (J.holiday_amount_share, X.HOLIDAY_AMOUNT_SHARE_SQL),
    "holiday_sector_amount": (J.holiday_sector_amount, X.HOLIDAY_SECTOR_AMOUNT_SQL),
    "amount_distribution": (J.amount_distribution, X.AMOUNT_DISTRIBUTION_SQL),
    "latest_trades": (J.latest_trades, X.LATEST_TRADES_SQL),
    "trade_size_tiers": (J.trade_size_tiers, X.TRADE_SIZE_TIERS_SQL),
    "filtered_trades": (J.filtered_trades, X.FILTERED_TRADES_SQL),
    "filter_options": (J.filter_options, X.FILTER_OPTIONS_SQL),
    "ingest_raw_tables": (FJ.ingest_raw_tables, X.INGEST_RAW_TABLES_SQL),
    "key_integrity": (FJ.key_integrity, X.KEY_INTEGRITY_SQL),
    "round_trip_check": (FJ.round_trip_check, X.ROUND_TRIP_CHECK_SQL),
    "vocab_first_seen_days": (FJ.vocab_first_seen_days, X.VOCAB_FIRST_SEEN_DAYS_SQL),
    "vocab_sorted_tickers": (FJ.vocab_sorted_tickers, X.VOCAB_SORTED_TICKERS_SQL),
    "one_hot_lookup": (FJ.one_hot_lookup, X.ONE_HOT_LOOKUP_SQL),
    "label_lookup": (FJ.label_lookup, X.LABEL_LOOKUP_SQL),
    "consume_feed_encode": (FJ.consume_feed_encode, X.CONSUME_FEED_ENCODE_SQL),
    "feed_parse_errors": (FJ.feed_parse_errors, X.FEED_PARSE_ERRORS_SQL),
    "stream_trade_size_tiers": (FJ.stream_trade_size_tiers, X.STREAM_TRADE_SIZE_TIERS_SQL),
    "stream_filtered_count": (FJ.stream_filtered_count, X.STREAM_FILTERED_COUNT_SQL),
    "stream_latest_trades": (FJ.stream_latest_trades, X.STREAM_LATEST_TRADES_SQL),
    "stream_volume_by_ticker": (FJ.stream_volume_by_ticker, X.STREAM_VOLUME_BY_TICKER_SQL),
    "stream_amount_by_tier_and_type": (FJ.stream_amount_by_tier_and_type, X.STREAM_AMOUNT_BY_TIER_AND_TYPE_SQL),
    "stream_dedup_trades": (FJ.stream_dedup_trades, X.STREAM_DEDUP_TRADES_SQL),
    "final_encoded_table": (FJ.final_encoded_table, X.FINAL_ENCODED_TABLE_SQL),
    "sanitize_columns": (FJ.sanitize_columns, X.SANITIZE_COLUMNS_SQL),
    "adhoc_holiday_rows": (FJ.adhoc_holiday_rows, X.ADHOC_HOLIDAY_ROWS_SQL),
    "adhoc_technology_volume_2024": (FJ.adhoc_technology_volume_2024, X.ADHOC_TECHNOLOGY_VOLUME_2024_SQL),
    "adhoc_top_customers": (FJ.adhoc_top_customers, X.ADHOC_TOP_CUSTOMERS_SQL),
    "adhoc_sector_breakdown": (FJ.adhoc_sector_breakdown, X.ADHOC_SECTOR_BREAKDOWN_SQL),
    "reconcile_counts": (FJ.reconcile_counts, X.RECONCILE_COUNTS_SQL),
    "portfolio_value_history": (J.portfolio_value_history, X.PORTFOLIO_VALUE_HISTORY_SQL),
    "named_sql_batch": (J.named_sql_batch, X.NAMED_SQL_BATCH_SQL),
    "stream_final_table": (FJ.stream_final_table, X.STREAM_FINAL_TABLE_SQL),
    "stream_late_trades": (FJ.stream_late_trades, X.STREAM_LATE_TRADES_SQL),
    "trade_concentration": (FJ.trade_concentration, X.TRADE_CONCENTRATION_SQL),
    "daily_price_coverage": (FJ.daily_price_coverage, X.DAILY_PRICE_COVERAGE_SQL),
}

TABLES = ["trades", "dim_customer", "dim_date", "dim_stock", "daily_trade_prices", "trade_feed"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return [(x is None, str(type(x).__name__), x if not isinstance(x, float) else round(x, 3)) for x in row]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_rows_match(got, want):
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: [str(k) for k in _sort_key(r)])
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=lambda r: [str(k) for k in _sort_key(r)])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def module_warehouse(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.tickflow.warehouse", folder)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield folder
    spark.conf.unset("spark.tickflow.warehouse")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, duck, odd_dir, module_warehouse, name):
    job, sql = CASES[name]
    got = job(spark, odd_dir).collect()
    want = duck.execute(sql).fetchall()
    assert_rows_match(got, want)
