"""The daily trade job, stage by stage, as composable plans.

Each stage takes the previous one's DataFrames and returns new ones. Fitting
steps (medians, outlier rules) run small aggregations and keep only their
statistics; everything else stays lazy, so a downstream query compiles into
one plan from the raw scans to its result and Catalyst prunes the columns and
pushes the filters it does not need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import cleaning, encoding, star
from tickflow.schemas import BATCH_TABLES, TICKERS
from tickflow.sources import sinks
from tickflow.sources.tables import read_table, table_path

TRADE_MEASURES = ["quantity", "average_trade_size", "cumulative_portfolio_value"]


@dataclass
class RawTables:
    """The five batch inputs, typed and with NaN turned into null."""

    trades: DataFrame
    customers: DataFrame
    dates: DataFrame
    stocks: DataFrame
    prices: DataFrame
    list_inputs: Callable[[], tuple | None] = lambda: None

    @cached_property
    def identity(self) -> tuple | None:
        """Identity of the stored files, listed when first asked for; see ``input_identity``."""
        return self.list_inputs()

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "trades": self.trades,
            "dim_customer": self.customers,
            "dim_date": self.dates,
            "dim_stock": self.stocks,
            "daily_trade_prices": self.prices,
        }


def input_identity(spark: SparkSession, source_dir: str, tables: Iterable[str] = BATCH_TABLES) -> tuple:
    """Identity of the files of ``tables``: their number, and a sum over the hashes of path, size and time.

    Spark lists the files, without reading them, so this works on any store that it reads.
    """
    files = [
        spark.read.format("binaryFile").load(table_path(source_dir, name)).select("path", "length", "modificationTime")
        for name in tables
    ]
    listed = reduce(DataFrame.unionAll, files)
    return tuple(listed.agg(F.count("*"), F.sum(F.xxhash64(*listed.columns).cast("decimal(38,0)"))).first())


def load_raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(
        trades=read_table(spark, source_dir, "trades"),
        customers=read_table(spark, source_dir, "dim_customer"),
        dates=read_table(spark, source_dir, "dim_date"),
        stocks=read_table(spark, source_dir, "dim_stock"),
        prices=read_table(spark, source_dir, "daily_trade_prices"),
        list_inputs=lambda: input_identity(spark, source_dir),
    )


@dataclass
class FilledPrices:
    medians: list[tuple[str, float | None]]
    prices: DataFrame
    counts: dict[str, int] | None = None  # non-null values per ticker column after filling


def fill_prices(prices: DataFrame, exact: bool = True) -> FilledPrices:
    """Fill each ticker column holding a null with its median."""
    medians, counts = cleaning.fit_medians_counted(prices, TICKERS, exact=exact)
    return FilledPrices(medians, cleaning.impute(prices, medians), counts)


@dataclass
class LoggedTable:
    profiles: list[cleaning.ColumnProfile]
    table: DataFrame


def log_prices(filled: DataFrame, counts: dict[str, int] | None = None) -> LoggedTable:
    """Apply the ten-percent IQR log rule to every ticker column of the filled prices."""
    profiles = cleaning.iqr_profile(filled, TICKERS, "daily_trade_prices", counts=counts)
    return LoggedTable(profiles, cleaning.apply_log_rule(filled, profiles))


def log_trades(trades: DataFrame) -> LoggedTable:
    """Apply the ten-percent IQR log rule to the three trade measures, which become doubles."""
    profiles = cleaning.iqr_profile(trades, TRADE_MEASURES, "trades")
    return LoggedTable(profiles, cleaning.apply_log_rule(trades, profiles, as_double=TRADE_MEASURES))


@dataclass
class Cleaned:
    """Outputs of the cleaning stage."""

    medians: list[tuple[str, float | None]]
    filled_prices: DataFrame
    price_profiles: list[cleaning.ColumnProfile]
    prices: DataFrame
    trade_profiles: list[cleaning.ColumnProfile]
    trades: DataFrame

    @property
    def profiles(self) -> list[cleaning.ColumnProfile]:
        return self.price_profiles + self.trade_profiles


@dataclass(frozen=True)
class CleaningFit:
    """The statistics cleaning is fitted to: medians and the log decisions."""

    medians: list
    price_profiles: list
    trade_profiles: list


# Fitted statistics by input fingerprint, so jobs over unchanged inputs fit once per session.
_FITS: dict[tuple, CleaningFit] = {}
_MAX_FITS = 16


def fit_cleaning(raw: RawTables) -> CleaningFit:
    """Medians and log decisions of the inputs; prices and trades are fitted concurrently."""
    key = raw.identity
    fit = _FITS.get(key) if key else None
    if fit is None:

        def fit_prices():
            filled = fill_prices(raw.prices)
            return filled.medians, log_prices(filled.prices, filled.counts).profiles

        with ThreadPoolExecutor(max_workers=2) as pool:
            prices = pool.submit(fit_prices)
            trades = pool.submit(lambda: log_trades(raw.trades).profiles)
            medians, price_profiles = prices.result()
            fit = CleaningFit(medians, price_profiles, trades.result())
        if len(_FITS) >= _MAX_FITS:
            _FITS.pop(next(iter(_FITS)))
        if key:
            _FITS[key] = fit
    return fit


def clean(raw: RawTables) -> Cleaned:
    """Fill and log-transform prices and trades with the fitted statistics."""
    fit = fit_cleaning(raw)
    filled = cleaning.impute(raw.prices, fit.medians)
    prices = cleaning.apply_log_rule(filled, fit.price_profiles)
    trades = cleaning.apply_log_rule(raw.trades, fit.trade_profiles, as_double=TRADE_MEASURES)
    return Cleaned(fit.medians, filled, fit.price_profiles, prices, fit.trade_profiles, trades)


def merge(raw: RawTables, cleaned: Cleaned) -> DataFrame:
    """The 16-column merged trade table."""
    return star.integrate_trades(cleaned.trades, raw.customers, raw.dates, raw.stocks, cleaned.prices)


def merged_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables to merged trades in one lazy plan (after the small fitting aggregations)."""
    raw = load_raw(spark, source_dir)
    return merge(raw, clean(raw))


# For each table stored in this session: the identity of its inputs and the folder of that version.
_STORED: dict[str, tuple[tuple, str]] = {}


def remember_stored(spark: SparkSession, path: str, identity: tuple) -> None:
    """Record that the current version of the table at ``path`` was made from the inputs of this identity."""
    _STORED[path] = identity, sinks.current_version(spark, path)


def stored_if_current(
    spark: SparkSession, source_dir: str, path: str, tables: Iterable[str] = BATCH_TABLES
) -> DataFrame | None:
    """The table stored at ``path`` in this session if no file of ``tables`` has changed since, else None."""
    identity, folder = _STORED.get(path, (None, None))
    if folder is None or identity != input_identity(spark, source_dir, tables):
        return None
    return spark.read.parquet(folder)


def merged_source(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The merged trades: the stored copy at ``path`` if current, else the lazy plan from the raw tables."""
    if path is not None:
        stored = stored_if_current(spark, source_dir, path)
        if stored is not None:
            return stored
    return merged_trades(spark, source_dir)


def encoded_trades(spark: SparkSession, source_dir: str, merged_path: str | None = None) -> DataFrame:
    """Merged trades encoded with the saved lookups."""
    return encoding.encode(merged_source(spark, source_dir, merged_path))


def with_source(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), *df.columns)
