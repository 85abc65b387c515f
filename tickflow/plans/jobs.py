"""Runnable jobs of the daily trade analytics, each a function of (spark, source_dir).

``source_dir`` holds the raw tables as ``<name>.parquet``. Jobs that store
results write them below the session's shared warehouse (see
``tickflow.session``), in a folder per input, and return the stored rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.columns import long_measures
from tickflow.operators import analytics, cleaning, dashboard, encoding, portfolio, star
from tickflow.plans import stages
from tickflow.schemas import TICKERS
from tickflow.session import apply_recommended_conf, output_dir
from tickflow.sources import sinks
from tickflow.sources.tables import import_csv, read_table, spread


def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    return output_dir(spark, source_dir, name)


def _encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded merged trades, from the stored merged table when it is current."""
    apply_recommended_conf(spark)
    return stages.encoded_trades(spark, source_dir, _out(spark, source_dir, "merged_trades"))


# ---------------------------------------------------------------------------
# Cleaning


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every column of the five batch inputs (NaN counted as null)."""
    raw = stages.load_raw(spark, source_dir)
    return cleaning.null_profile(raw.as_dict())


def median_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median of each price column holding a null; the saved imputation values."""
    apply_recommended_conf(spark)
    prices = read_table(spark, source_dir, "daily_trade_prices")
    medians = cleaning.fit_medians(prices, TICKERS)
    return sinks.write_and_reload(cleaning.medians_table(spark, medians), _out(spark, source_dir, "medians"))


def approx_median_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median (rank error at most 1/10000) of each price column holding a null."""
    prices = read_table(spark, source_dir, "daily_trade_prices")
    return cleaning.medians_table(spark, cleaning.fit_medians(prices, TICKERS, exact=False))


def imputation_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit table: per filled price column, nulls replaced by its median."""
    prices = read_table(spark, source_dir, "daily_trade_prices")
    medians = cleaning.fit_medians(prices, TICKERS)
    return sinks.write_and_reload(cleaning.imputation_audit(spark, medians), _out(spark, source_dir, "imputation_audit"))


def clean_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily prices with missing cells filled by each ticker's exact median; medians and audit saved."""
    apply_recommended_conf(spark)
    prices = read_table(spark, source_dir, "daily_trade_prices")
    filled = stages.fill_prices(prices)
    sinks.write_table(cleaning.medians_table(spark, filled.medians), _out(spark, source_dir, "medians"))
    sinks.write_table(cleaning.imputation_audit(spark, filled.medians), _out(spark, source_dir, "imputation_audit"))
    return sinks.write_and_reload(filled.prices, _out(spark, source_dir, "filled_prices"))


def log_outlier_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled prices with the ten-percent IQR log rule applied per ticker column."""
    apply_recommended_conf(spark)
    prices = read_table(spark, source_dir, "daily_trade_prices")
    logged = stages.log_prices(stages.fill_prices(prices).prices)
    return sinks.write_and_reload(logged.table, _out(spark, source_dir, "cleaned_prices"))


def log_outlier_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades with the ten-percent IQR log rule applied to the three measures; dimensions copied."""
    apply_recommended_conf(spark)
    raw = stages.load_raw(spark, source_dir)
    logged = stages.log_trades(raw.trades)
    for name, df in (("dim_customer", raw.customers), ("dim_date", raw.dates), ("dim_stock", raw.stocks)):
        sinks.write_table(df, _out(spark, source_dir, f"cleaned_{name}"))
    return sinks.write_and_reload(logged.table, _out(spark, source_dir, "cleaned_trades"))


def iqr_outlier_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles, fences and outlier share of each filled price column and trade measure."""
    raw = stages.load_raw(spark, source_dir)
    filled = stages.fill_prices(raw.prices).prices
    profiles = cleaning.iqr_profile(filled, TICKERS, "daily_trade_prices") + cleaning.iqr_profile(
        raw.trades, stages.TRADE_MEASURES, "trades"
    )
    return cleaning.profile_table(spark, profiles)


def approx_iqr_outlier_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles (rank error at most 1/10000) with exact outlier shares for their fences."""
    raw = stages.load_raw(spark, source_dir)
    filled = stages.fill_prices(raw.prices).prices
    profiles = cleaning.iqr_profile(filled, TICKERS, "daily_trade_prices", exact=False) + cleaning.iqr_profile(
        raw.trades, stages.TRADE_MEASURES, "trades", exact=False
    )
    return cleaning.profile_table(spark, profiles)


def log_transform_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per examined column: outlier share, zero test and the logarithm that replaces it, if any."""
    raw = stages.load_raw(spark, source_dir)
    filled = stages.fill_prices(raw.prices).prices
    profiles = cleaning.iqr_profile(filled, TICKERS, "daily_trade_prices") + cleaning.iqr_profile(
        raw.trades, stages.TRADE_MEASURES, "trades"
    )
    return cleaning.decision_table(spark, profiles)


# ---------------------------------------------------------------------------
# Star schema


def unpivot_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide daily prices as (date, stock_ticker, stock_price), missing prices kept."""
    return star.unpivot_prices(read_table(spark, source_dir, "daily_trade_prices"))


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per join of trades: rows without a match and extra rows made by repeated keys."""
    raw = stages.load_raw(spark, source_dir)
    return star.join_coverage(raw.trades, raw.customers, raw.dates, raw.stocks, raw.prices)


def build_merged_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, join and store the 16-column merged trade table, with every cleaning output saved."""
    apply_recommended_conf(spark)
    raw = stages.load_raw(spark, source_dir)
    cleaned = stages.clean(raw)
    with ThreadPoolExecutor(max_workers=4) as pool:
        medians, audit = cleaning.medians_table(spark, cleaned.medians), cleaning.imputation_audit(spark, cleaned.medians)
        saved = [
            pool.submit(sinks.write_table, medians, _out(spark, source_dir, "medians")),
            pool.submit(sinks.write_table, audit, _out(spark, source_dir, "imputation_audit")),
        ]
        prices = pool.submit(sinks.write_and_reload, cleaned.prices, _out(spark, source_dir, "cleaned_prices"))
        trades = pool.submit(sinks.write_and_reload, cleaned.trades, _out(spark, source_dir, "cleaned_trades"))
        prices, trades = prices.result(), trades.result()
        for write in saved:
            write.result()  # a failed write fails the job
    merged = star.integrate_trades(trades, raw.customers, raw.dates, raw.stocks, prices)
    path = _out(spark, source_dir, "merged_trades")
    stored = sinks.publish(spread(merged), path, table="stockanalytics")
    stages.remember_stored(spark, path, raw.identity)
    return stored


def merge_csv_inputs(spark: SparkSession, csv_dir: str, multi_line: bool = False) -> DataFrame:
    """The merged trade table straight from headed CSV files ``<table>.csv``, the form in which raw inputs arrive.

    Set ``multi_line`` if fields hold line breaks in quotes.
    """
    typed = sinks.new_version(_out(spark, csv_dir, "from_csv"))
    return build_merged_trades(spark, import_csv(spark, csv_dir, typed, multi_line=multi_line))


def portfolio_value_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of every customer's holdings at each month's end, at the latest filled prices."""
    apply_recommended_conf(spark)
    filled = stages.fill_prices(read_table(spark, source_dir, "daily_trade_prices")).prices
    return portfolio.value_history(read_table(spark, source_dir, "trades"), star.unpivot_prices(filled))


# ---------------------------------------------------------------------------
# Encoding and decoding


def encode_with_saved_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged trades encoded with the saved lookups, stored."""
    apply_recommended_conf(spark)
    return sinks.write_and_reload(_encoded(spark, source_dir), _out(spark, source_dir, "encoded_trades"))


def analytics_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The partly decoded relation the ten analytical queries read."""
    apply_recommended_conf(spark)
    return encoding.analytics_view(_encoded(spark, source_dir))


def dashboard_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readable columns every dashboard chart reads."""
    apply_recommended_conf(spark)
    return encoding.dashboard_dataset(_encoded(spark, source_dir))


def prepare_visualization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded trades decoded back into the readable 16-column table, stored for the dashboard."""
    apply_recommended_conf(spark)
    decoded = encoding.decode(_encoded(spark, source_dir))
    return sinks.write_and_reload(decoded, _out(spark, source_dir, "readable_trades"))


# ---------------------------------------------------------------------------
# The ten analytical queries


def _view(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return encoding.analytics_view(_encoded(spark, source_dir))


def volume_by_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total traded quantity per ticker, in ticker order."""
    return analytics.volume_by_ticker(_view(spark, source_dir))


def avg_price_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean stock price per sector over trades."""
    return analytics.avg_price_by_sector(_view(spark, source_dir))


def weekend_buy_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of weekend trades per transaction type."""
    return analytics.weekend_buy_sell(_view(spark, source_dir))


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with more than ten transactions."""
    return analytics.active_customers(_view(spark, source_dir))


def amount_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total trade amount per day-name code, largest first."""
    return analytics.amount_by_weekday(_view(spark, source_dir))


def top_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five tickers with the largest total traded quantity."""
    return analytics.top_tickers(_view(spark, source_dir))


def avg_amount_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trade amount per customer account type."""
    return analytics.avg_amount_by_account(_view(spark, source_dir))


def count_by_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of trades per holiday code."""
    return analytics.count_by_holiday(_view(spark, source_dir))


def weekend_volume_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total weekend quantity per sector, largest first."""
    return analytics.weekend_volume_by_sector(_view(spark, source_dir))


def amount_by_tier_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact total trade amount per liquidity tier and transaction type, in cents."""
    return analytics.amount_by_tier_and_type(_view(spark, source_dir))


def amount_by_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades and amount for every combination of sector, tier, type and account, with all subtotals."""
    return analytics.amount_by_combination(_dashboard(spark, source_dir))


def publish_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ten queries over the view; store each result as its own table.

    Returns the ten results in one long relation (result_name, group1, group2, value).
    """
    return analytics.combine_results(publish_results(spark, source_dir, _view(spark, source_dir)))


def publish_results(spark: SparkSession, source_dir: str, view: DataFrame) -> dict[str, DataFrame]:
    """Store each of the ten results as its own table; the small jobs run concurrently.

    Trades are read twice: for the customers, and for a stored summary that gives the other nine results.
    """
    summary = sinks.write_and_reload(analytics.summarise(view), _out(spark, source_dir, "analytics_summary"))
    results = analytics.results_from_summary(summary) | {"active_customers": analytics.active_customers(view)}
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(sinks.publish, result, _out(spark, source_dir, f"results/{name}"), name)
            for name, result in results.items()
        }
        return {name: f.result() for name, f in futures.items()}


def named_sql_batch(spark: SparkSession, source_dir: str, statements: dict[str, str] | None = None) -> DataFrame:
    """Run a caller's named SQL statements over the view ``transactions`` and store each result under its name.

    Each statement returns a label column and numeric columns. Returns all results in one long relation (statement,
    label, measure, value). A statement that fails raises an error that names it.
    """
    view = sinks.write_and_reload(_view(spark, source_dir), _out(spark, source_dir, "analytics_view"))
    results = []
    for name, result in analytics.run_sql_batch(view, statements or analytics.TURNOVER_STATEMENTS).items():
        try:
            stored = sinks.publish(result, _out(spark, source_dir, f"statements/{name}"), name)
        except Exception as e:
            raise RuntimeError(f"statement {name} failed") from e
        labelled = long_measures(stored, 1).select(F.col("group1").alias("label"), "measure", "value")
        results.append(labelled.select(F.lit(name).alias("statement"), "*"))
    return reduce(DataFrame.unionByName, results)


# ---------------------------------------------------------------------------
# Dashboard


def _dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return encoding.dashboard_dataset(_encoded(spark, source_dir))


def _readable(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return encoding.decode(_encoded(spark, source_dir))


def amount_by_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: total trade amount per ticker."""
    return dashboard.amount_by_ticker(_dashboard(spark, source_dir))


def sector_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: mean stock price per sector."""
    return dashboard.sector_price(_dashboard(spark, source_dir))


def buy_sell_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: trades per transaction type, most frequent first."""
    return dashboard.buy_sell_counts(_dashboard(spark, source_dir))


def activity_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: trades per day of the week, Monday to Sunday."""
    return dashboard.activity_by_weekday(_dashboard(spark, source_dir))


def trades_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: trades per customer, by customer id."""
    return dashboard.trades_per_customer(_dashboard(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: the ten customers with the largest total trade amount."""
    return dashboard.top_customers(_dashboard(spark, source_dir))


def sector_price_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: mean stock price per sector and transaction type."""
    return dashboard.sector_price_by_type(_dashboard(spark, source_dir))


def holiday_avg_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: mean trade amount on holidays against regular days."""
    return dashboard.holiday_avg_amount(_dashboard(spark, source_dir))


def holiday_amount_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: total amount on holidays and regular days with each one's share."""
    return dashboard.holiday_amount_share(_dashboard(spark, source_dir))


def holiday_sector_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard chart: total amount per sector on holidays and on regular days."""
    return dashboard.holiday_sector_amount(_dashboard(spark, source_dir))


def amount_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact box-plot statistics of trade amount per account type.

    The exact search reads its input several times, so the two columns it needs
    are stored once and read back instead of recomputing the joins each pass.
    """
    needed = _dashboard(spark, source_dir).select("customer_account_type", "total_trade_amount")
    stored = sinks.write_and_reload(needed, _out(spark, source_dir, "work/amount_by_account"))
    return dashboard.amount_distribution(stored)


def approx_amount_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate box-plot statistics of trade amount per account type, in one aggregation."""
    return dashboard.amount_distribution(_dashboard(spark, source_dir), exact=False)


def latest_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitor table: the 100 most recent readable trades, newest first, with the row count."""
    return dashboard.latest_trades(_readable(spark, source_dir))


def trade_size_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitor chart: readable trades per quantity size tier."""
    return dashboard.trade_size_tiers(_readable(spark, source_dir))


# The selection the dashboard's export uses by default.
DEFAULT_SELECTION = {
    "tickers": ["STK001", "STK005"],
    "sectors": [],
    "account_types": ["Retail"],
    "start": "2024-01-01",
    "end": "2024-03-31",
}


def filtered_trades(spark: SparkSession, source_dir: str, selection: dict | None = None) -> DataFrame:
    """Dashboard rows passing the ticker, sector, account and date filters, exported as CSV."""
    sel = dict(DEFAULT_SELECTION, **(selection or {}))
    rows = dashboard.filter_trades(_dashboard(spark, source_dir), **sel)
    stored = sinks.write_and_reload(rows, _out(spark, source_dir, "filtered_trades"))
    sinks.export_csv(stored, _out(spark, source_dir, "exports/filtered_trades"), skip_empty=False, stamp=True)
    return stored


# The selection that a refresh of the whole dashboard uses by default.
DASHBOARD_SELECTION = {
    "tickers": [],
    "sectors": ["Technology", "Energy"],
    "account_types": ["Retail"],
    "start": "2024-01-01",
    "end": "2024-12-31",
}


def dashboard_for_selection(spark: SparkSession, source_dir: str, selection: dict | None = None) -> DataFrame:
    """Every dashboard chart over only the trades that pass the selection, in one long relation.

    The selected rows are also exported as CSV, and the latest 100 of them stored with the row count.
    """
    selection = DASHBOARD_SELECTION if selection is None else selection
    rows = dashboard.filter_trades(_dashboard(spark, source_dir), **selection)
    rows = sinks.write_and_reload(rows, _out(spark, source_dir, "selection/rows"))
    sinks.export_csv(rows, _out(spark, source_dir, "exports/selection"), skip_empty=False, stamp=True)
    readable = dashboard.filter_trades(_readable(spark, source_dir), **selection)
    readable = sinks.write_and_reload(readable, _out(spark, source_dir, "selection/readable"))
    sinks.write_table(dashboard.latest_trades(readable), _out(spark, source_dir, "selection/latest_trades"))
    charts = [
        long_measures(chart(readable if name == "trade_size_tiers" else rows), keys).select(F.lit(name).alias("chart"), "*")
        for name, (chart, keys) in dashboard.CHARTS.items()
    ]
    return reduce(DataFrame.unionByName, charts)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter choices read back from the published analytical results, in the database when one is named."""
    view = _view(spark, source_dir)
    names = ["volume_by_ticker", "avg_price_by_sector", "avg_amount_by_account"]
    for name in names:
        query = analytics.ANALYTICS[name][0]
        sinks.publish(query(view), _out(spark, source_dir, f"results/{name}"), table=name)
    published = [sinks.read_published(spark, _out(spark, source_dir, f"results/{n}"), n) for n in names]
    return dashboard.filter_options(spark, *published)
