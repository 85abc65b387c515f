"""Jobs around the split, the lookups, the trade feed, the final table and ad-hoc SQL.

Each is a function of (spark, source_dir), like the batch jobs, and writes
below the session's shared warehouse.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.operators import adhoc, checks, encoding, split
from tickflow.plans import jobs, stages
from tickflow.schemas import MERGED_COLUMNS, RAW_TABLES
from tickflow.session import apply_recommended_conf, output_dir
from tickflow.sources import sinks
from tickflow.sources.tables import count_nan_cells, nan_as_null, read_stored, spread, table_path
from tickflow.streaming import feed, monitors, sessions

STREAM_SELECTION = {
    "tickers": ["STK001", "STK005"],
    "account_types": ["Retail"],
    "sectors": [],
    "start": "2024-11-01",
    "end": "2024-11-30",
}
MONITOR_INTERVAL = "30 seconds"


def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    if name == "stream" or name.startswith("stream/"):
        name = f"stream-{STREAM_VERSION}" + name[len("stream"):]
    return output_dir(spark, source_dir, name)


# Raised by hand when stored stream output or its checkpoints can't be continued by newer code.
STREAM_VERSION = 2


def stored_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged trades written to the warehouse and read back, cutting the join lineage.

    Within a session the stored copy is reused while the inputs are unchanged.
    """
    apply_recommended_conf(spark)
    path = _out(spark, source_dir, "merged_trades")
    stored = stages.stored_if_current(spark, source_dir, path)
    if stored is not None:
        return stored
    identity = stages.input_identity(spark, source_dir)
    stored = sinks.write_and_reload(spread(stages.merged_trades(spark, source_dir)), path)
    stages.remember_stored(spark, path, identity)
    return stored


# ---------------------------------------------------------------------------
# Input checks


def ingest_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the six raw tables against their declared schemas, null the NaNs and store typed copies.

    Returns one row per table: rows read (equal to rows written) and NaN cells nulled.
    """
    rows = []
    for name in RAW_TABLES:
        stored = read_stored(spark, source_dir, name)
        # Counted while the copy is written, in the same single pass.
        seen = Observation(f"ingest_{name}")
        observed = stored.observe(seen, F.count(F.lit(1)).alias("n"), count_nan_cells(stored).alias("nan"))
        sinks.write_table(nan_as_null(observed), _out(spark, source_dir, f"typed/{name}"))
        stats = seen.get
        rows.append((name, int(stats["n"]), int(stats["nan"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, nan_cells bigint")


def trade_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest customers and tickers with their share of all trades: where the hot keys are."""
    return checks.concentration(read_stored(spark, source_dir, "trades"), ["customer_id", "stock_ticker"])


def daily_price_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ticker and month: daily price rows, missing prices and their share (before filling)."""
    from tickflow.operators.star import unpivot_prices
    from tickflow.sources.tables import read_table

    return checks.price_coverage(unpivot_prices(read_table(spark, source_dir, "daily_trade_prices")))


def key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated transaction ids, exact repeated rows and missing tickers of the trade table."""
    return checks.key_integrity(read_stored(spark, source_dir, "trades"))


def round_trip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows that do not survive encoding and decoding unchanged, and the decoded rows they became."""
    merged = stored_merged(spark, source_dir)
    carried = merged.withColumn("__original", F.struct(*MERGED_COLUMNS))
    decoded = encoding.decode(encoding.encode(carried))
    return checks.round_trip_differences(decoded, "__original", MERGED_COLUMNS)


# ---------------------------------------------------------------------------
# Split and lookups


def split_for_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows with ``streamed`` set on an exact, reproducible 5% sample; both shares and
    the vocabularies of the 95% share stored."""
    return _split_stored(spark, source_dir, stored_merged(spark, source_dir))


def _split_stored(spark: SparkSession, source_dir: str, merged: DataFrame) -> DataFrame:
    """Mark the sample and store both shares in one write, partitioned by ``streamed``."""
    path, identity = _out(spark, source_dir, "split"), stages.input_identity(spark, source_dir)
    hashes = sinks.write_and_reload(split.row_hashes(merged), _out(spark, source_dir, "work/row_hashes"))
    sinks.write_table(split.split_sample(merged, hashes=hashes), path, partition_by=["streamed"])
    marked = _read_split(spark, source_dir)
    batch = marked.where(~F.col("streamed")).drop("streamed")
    days = encoding.vocabulary_first_seen(batch, "day_name", ["timestamp", "transaction_id"])
    tickers = encoding.vocabulary_sorted(batch, "stock_ticker")
    sinks.write_table(days, _out(spark, source_dir, "lookups/day_names"))
    sinks.write_table(tickers, _out(spark, source_dir, "lookups/tickers"))
    stages.remember_stored(spark, path, identity)
    return marked


def _ensure_split(spark: SparkSession, source_dir: str) -> None:
    """Split the merged rows unless the stored split is from the present inputs."""
    if stages.stored_if_current(spark, source_dir, _out(spark, source_dir, "split")) is None:
        split_for_stream(spark, source_dir)


SPLIT_SCHEMA = T.StructType(schemas.MERGED.fields + [T.StructField("streamed", T.BooleanType())])


def _read_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored split, typed by its declared schema (also when a share is empty); filters on
    ``streamed`` prune to that share's folder."""
    return sinks.read_current(spark, _out(spark, source_dir, "split"), SPLIT_SCHEMA)


def vocab_first_seen_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct day names of the merged rows in order of first appearance."""
    vocab = encoding.vocabulary_first_seen(stored_merged(spark, source_dir), "day_name", ["timestamp", "transaction_id"])
    return sinks.write_and_reload(vocab, _out(spark, source_dir, "lookups/day_names_all"))


def vocab_sorted_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tickers of the merged rows, exactly as stored, in code-point order."""
    vocab = encoding.vocabulary_sorted(stored_merged(spark, source_dir), "stock_ticker")
    return sinks.write_and_reload(vocab, _out(spark, source_dir, "lookups/tickers_all"))


def one_hot_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator names fitting would create for each one-hot source column."""
    lookup = encoding.one_hot_lookup(stored_merged(spark, source_dir))
    return sinks.write_and_reload(lookup, _out(spark, source_dir, "lookups/one_hot_all"))


def label_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value-to-code pairs of the four label-encoded columns, fitted on the merged rows."""
    merged = stored_merged(spark, source_dir)
    days = encoding.vocabulary_first_seen(merged, "day_name", ["timestamp", "transaction_id"])
    tickers = encoding.vocabulary_sorted(merged, "stock_ticker")
    return sinks.write_and_reload(encoding.label_lookup(spark, days, tickers), _out(spark, source_dir, "lookups/labels_all"))


def encode_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the lookups on the 95% batch share, store them and the encoded batch rows.

    Label codes and indicator columns are those of the stored lookups, so these decode the rows. A new sector or an
    odd spelling gets an indicator of its own.
    """
    _ensure_split(spark, source_dir)
    return _encode_batch_share(spark, source_dir)


def _encode_batch_share(spark: SparkSession, source_dir: str) -> DataFrame:
    batch = _read_split(spark, source_dir).where(~F.col("streamed")).drop("streamed")
    days = sinks.read_current(spark, _out(spark, source_dir, "lookups/day_names"))
    tickers = sinks.read_current(spark, _out(spark, source_dir, "lookups/tickers"))
    codes = sinks.write_and_reload(encoding.label_lookup(spark, days, tickers), _out(spark, source_dir, "lookups/labels"))
    names = sinks.write_and_reload(encoding.indicator_lookup(batch), _out(spark, source_dir, "lookups/one_hot"))
    return sinks.write_and_reload(encoding.encode_by_lookup(batch, codes, names), _out(spark, source_dir, "encoded_batch"))


def publish_trade_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the streamed 5% as JSON messages followed by one end marker; return what was published."""
    _ensure_split(spark, source_dir)
    return _publish_streamed_share(spark, source_dir)


def _publish_streamed_share(spark: SparkSession, source_dir: str) -> DataFrame:
    streamed = _read_split(spark, source_dir).where(F.col("streamed")).select(*MERGED_COLUMNS)
    topic = sinks.new_version(_out(spark, source_dir, "replay_topic"))
    feed.publish_replay(feed.replay_messages(streamed), path=topic)
    return spark.read.parquet(topic)


# ---------------------------------------------------------------------------
# Consuming the feed


def _feed_path(source_dir: str) -> str:
    return table_path(source_dir, "trade_feed")


def _parsed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.parse_messages(feed.read_feed_stream(spark, _feed_path(source_dir)))


def consume_feed_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed: drop markers, quarantine bad messages, append encoded trades to the stream history.

    When a database is named, its final table is replaced with the history and all stream rows.
    """
    stream = _consume(spark, source_dir)
    if sinks.jdbc_options(spark) is not None:
        _publish_final(spark, source_dir, encoding.encode(stored_merged(spark, source_dir)), stream)
    return stream


def _consume(spark: SparkSession, source_dir: str) -> DataFrame:
    messages = _route_feed(spark, source_dir)
    return messages.where(~F.col("bad")).drop("bad", "arrival_ts", "value")


def _route_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and parse new messages once, append them to the stored ones, and return all of these."""
    base = _out(spark, source_dir, "stream")
    routed = feed.routed_messages(_parsed_feed(spark, source_dir))
    feed.run_to_files(routed, f"{base}/messages", f"{base}/_checkpoints/messages", partition_by=["bad"])
    return sinks.read_or_empty(spark, f"{base}/messages", routed.schema)


def feed_parse_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined feed messages: neither an end marker nor a complete JSON object."""
    return feed.quarantine(_route_feed(spark, source_dir))


def _stream_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.trade_rows(_parsed_feed(spark, source_dir), keep=["msg_offset", "arrival_ts"])


def _monitor(spark: SparkSession, source_dir: str, name: str, aggregate: DataFrame) -> DataFrame:
    base = _out(spark, source_dir, "stream")
    monitors.run_complete(aggregate, f"{base}/monitors/{name}", f"{base}/_checkpoints/{name}")
    return sinks.read_current(spark, f"{base}/monitors/{name}", aggregate.schema)


def stream_trade_size_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live monitor: running count of streamed trades per quantity size tier."""
    return _monitor(spark, source_dir, "trade_size_tiers", monitors.trade_size_tiers(_stream_trades(spark, source_dir)))


def stream_filtered_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live monitor: running count of streamed trades matching the dashboard selection."""
    agg = monitors.filtered_count(_stream_trades(spark, source_dir), **STREAM_SELECTION)
    counted = _monitor(spark, source_dir, "filtered_count", agg)
    # Before any message has arrived the running count is 0.
    return counted.unionByName(spark.createDataFrame([(0,)], "row_count long")).agg(
        F.max("row_count").alias("row_count")
    )


def stream_volume_by_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total quantity and trade count per ticker over the streamed trades."""
    return _monitor(spark, source_dir, "volume_by_ticker", monitors.volume_by_ticker(_stream_trades(spark, source_dir)))


def stream_amount_by_tier_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running exact total amount and trade count per liquidity tier and transaction type."""
    agg = monitors.amount_by_tier_and_type(_stream_trades(spark, source_dir))
    return _monitor(spark, source_dir, "amount_by_tier_and_type", agg)


def start_monitors(spark: SparkSession, source_dir: str, interval: str = MONITOR_INTERVAL) -> dict:
    """Start the live monitors on a processing-time trigger; returns the running queries by name.

    Each keeps its table below ``stream/monitors`` current: size tiers, the
    filtered count, volume per ticker and amount per tier and type (replaced per
    trigger), and the latest 100 trades (one folder per batch). Stop them with
    ``query.stop()``; their checkpoints let them resume where they stopped.
    """
    trades = _stream_trades(spark, source_dir)
    base = _out(spark, source_dir, "stream")
    aggregates = {
        "trade_size_tiers": monitors.trade_size_tiers(trades),
        "filtered_count": monitors.filtered_count(trades, **STREAM_SELECTION),
        "volume_by_ticker": monitors.volume_by_ticker(trades),
        "amount_by_tier_and_type": monitors.amount_by_tier_and_type(trades),
    }
    running = {
        name: monitors.run_complete(
            agg, f"{base}/monitors/{name}", f"{base}/_checkpoints/live_{name}", available_now=False, interval=interval
        )
        for name, agg in aggregates.items()
    }
    latest = trades.select(*_latest_columns())
    running["latest_trades"] = monitors.run_per_batch(
        latest, f"{base}/live_latest", f"{base}/_checkpoints/live_latest", monitors.latest_step(100),
        available_now=False, interval=interval,
    )
    return running


def _latest_columns():
    return [
        "msg_offset",
        "arrival_ts",
        "transaction_id",
        "timestamp",
        "customer_id",
        "stock_ticker",
        "transaction_type",
        F.col("quantity").try_cast("bigint").alias("quantity"),
        "total_trade_amount",
    ]


def stream_latest_trades(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Live monitor: the ``k`` most recently arrived streamed trades, newest first."""
    rows = _stream_trades(spark, source_dir).select(*_latest_columns())
    base = _out(spark, source_dir, "stream")
    monitors.run_per_batch(rows, f"{base}/latest", f"{base}/_checkpoints/latest", monitors.latest_step(k))
    latest = monitors.read_latest(spark, f"{base}/latest", k)
    if latest is None:
        schema = T.StructType([T.StructField("position", T.IntegerType())] + rows.schema.fields)
        return spark.createDataFrame([], schema)
    return latest


def stream_dedup_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed trades without redeliveries: one row per transaction id, from its first delivery."""
    rows = _stream_trades(spark, source_dir).select(
        "transaction_id",
        "msg_offset",
        "timestamp",
        "customer_id",
        "stock_ticker",
        "transaction_type",
        F.col("quantity").try_cast("bigint").alias("quantity"),
        "stock_price",
        "total_trade_amount",
    )
    base = _out(spark, source_dir, "stream")
    monitors.run_dedup(rows, f"{base}/dedup", f"{base}/_checkpoints/dedup")
    schema = T.StructType(rows.schema.fields + [T.StructField("batch", T.LongType())])
    return sinks.read_or_empty(spark, f"{base}/dedup", schema).drop("batch")


def stream_quick_resales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live watch: what customers bought on a day and sold again within seven days.

    The result table is replaced after each trigger, so it can be read while the stream runs.
    """
    base = _out(spark, source_dir, "stream")
    monitors.run_quick_resales(_stream_trades(spark, source_dir), f"{base}/resales", f"{base}/_checkpoints/resales")
    return sinks.read_current(spark, f"{base}/resales/result", monitors.RESALES)


def trading_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished trading sessions of each customer in the feed: days on end with pauses of at most three days.

    Trades that arrive more than a week after their day are stored apart, below ``stream/sessions/late``.
    """
    base = _out(spark, source_dir, "stream")
    sessions.run_sessions(_stream_trades(spark, source_dir), f"{base}/sessions", f"{base}/_checkpoints/sessions")
    return sinks.read_or_empty(spark, f"{base}/sessions/finished", sessions.SESSIONS)


def stream_late_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trading day: trades and amount that arrived on the day itself, and those that came later.

    The stream stores each transaction's first delivery; the days are summed over these, so a trade counts however
    late it comes, and neither a redelivery nor a restart counts twice.
    """
    rows = feed.trade_rows(_parsed_feed(spark, source_dir), keep=["msg_offset", "arrival_ts"])
    rows = rows.select("transaction_id", "msg_offset", "arrival_ts", "timestamp", "total_trade_amount")
    base = _out(spark, source_dir, "stream")
    monitors.run_dedup(rows, f"{base}/arrivals", f"{base}/_checkpoints/arrivals", corrections=True)
    schema = T.StructType(rows.schema.fields + [T.StructField("batch", T.LongType())])
    arrivals = monitors.earliest(sinks.read_or_empty(spark, f"{base}/arrivals", schema).drop("batch"))
    return sinks.write_and_reload(monitors.late_trades(arrivals), f"{base}/monitors/late_trades")


# ---------------------------------------------------------------------------
# Final table and ad-hoc SQL


def final_encoded_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded history rows followed by the encoded stream rows, stored and loaded into the database."""
    apply_recommended_conf(spark)
    merged = stages.merged_source(spark, source_dir, _out(spark, source_dir, "merged_trades"))
    return _publish_final(spark, source_dir, encoding.encode(merged), _consume(spark, source_dir))


def _publish_final(spark: SparkSession, source_dir: str, history: DataFrame, stream: DataFrame) -> DataFrame:
    path, identity = _out(spark, source_dir, "final_encoded"), stages.input_identity(spark, source_dir, RAW_TABLES)
    stream = stages.with_source(stream.drop("msg_offset"), "stream")
    final = stages.with_source(history, "history").unionByName(stream)
    published = sinks.publish(final, path, table="stockanalytics_encoded")
    stages.remember_stored(spark, path, identity)
    return published


def stream_final_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the live final table: the encoded history, stored once, and every trade that the consumer appends.

    ``read_live_table`` gives its rows at any time, also while a consumer runs.
    """
    path = _out(spark, source_dir, "live_history")
    if stages.stored_if_current(spark, source_dir, path) is None:
        identity = stages.input_identity(spark, source_dir)
        sinks.write_table(encoding.encode(stored_merged(spark, source_dir)), path)
        stages.remember_stored(spark, path, identity)
    _consume(spark, source_dir)
    return read_live_table(spark, source_dir)


def read_live_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live final table as it stands: all history rows, and the stream rows of every finished micro-batch."""
    history = sinks.read_current(spark, _out(spark, source_dir, "live_history"))
    history = history.select(F.lit(None).cast("bigint").alias("msg_offset"), *history.columns)
    schema = T.StructType([*history.schema.fields, T.StructField("bad", T.BooleanType())])
    stream = sinks.read_or_empty(spark, _out(spark, source_dir, "stream") + "/messages", schema)
    stream = stream.where(~F.col("bad")).drop("bad")
    return stages.with_source(history, "history").unionByName(stages.with_source(stream, "stream"))


def _final(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final table, made anew unless it is stored and no input has changed since."""
    stored = stages.stored_if_current(spark, source_dir, _out(spark, source_dir, "final_encoded"), RAW_TABLES)
    return final_encoded_table(spark, source_dir) if stored is None else stored


def sanitize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final table under plain column names, indicators as 0/1, registered as the view full_stocks."""
    return adhoc.register(final_encoded_table(spark, source_dir).drop("source"))


def _ask(spark: SparkSession, source_dir: str, sql: str) -> DataFrame:
    adhoc.register(_final(spark, source_dir).drop("source"))
    return adhoc.run_query(spark, sql)


def adhoc_sql(spark: SparkSession, source_dir: str, sql: str | None = None) -> DataFrame:
    """Answer a caller's read-only SQL over full_stocks; by default, the sector breakdown."""
    return _ask(spark, source_dir, sql or adhoc.SECTOR_BREAKDOWN_SQL)


def adhoc_holiday_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-hoc question: rows of the final table marked as holidays."""
    return _ask(spark, source_dir, adhoc.HOLIDAY_ROWS_SQL)


def adhoc_technology_volume_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-hoc question: total traded quantity of Technology stocks in 2024."""
    return _ask(spark, source_dir, adhoc.TECHNOLOGY_VOLUME_2024_SQL)


def adhoc_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-hoc question: the top five customers by total trade amount."""
    return _ask(spark, source_dir, adhoc.TOP_CUSTOMERS_SQL)


def adhoc_sector_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-hoc question: trade count and total amount per sector; exported as CSV unless empty."""
    result = _ask(spark, source_dir, adhoc.SECTOR_BREAKDOWN_SQL)
    stored = sinks.write_and_reload(result, _out(spark, source_dir, "answers/sector_breakdown"))
    sinks.export_csv(stored, _out(spark, source_dir, "exports/sector_breakdown"), stamp=True)
    return stored


# ---------------------------------------------------------------------------
# Whole run


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the raw trades and of the stored merged, encoded, streamed and final tables."""
    trades = read_stored(spark, source_dir, "trades")
    merged = stored_merged(spark, source_dir)
    encoded = jobs.encode_with_saved_lookups(spark, source_dir)
    stream = _consume(spark, source_dir)
    final = _publish_final(spark, source_dir, encoded, stream).drop("source")
    stage_list = [
        ("trades", trades, len(trades.columns)),
        ("merged", merged, len(merged.columns)),
        ("encoded", encoded, len(encoded.columns)),
        ("stream", stream, len(stream.columns)),
        ("final", final, len(final.columns)),
    ]
    return checks.stage_counts(spark, stage_list)


def daily_trade_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily job: clean and merge, split, encode, replay, consume the feed, final table, analytics.

    Steps that don't need each other run side by side, so that one step's last tasks and small jobs leave no cores idle.
    Returns the stage counts of the run.
    """
    merged = jobs.build_merged_trades(spark, source_dir)

    def split_and_replay():
        _split_stored(spark, source_dir, merged)
        _encode_batch_share(spark, source_dir)
        _publish_streamed_share(spark, source_dir)

    def analyse(history: DataFrame):
        view = sinks.write_and_reload(encoding.analytics_view(history), _out(spark, source_dir, "analytics_view"))
        jobs.publish_results(spark, source_dir, view)

    with ThreadPoolExecutor(max_workers=4) as pool:
        consumed = pool.submit(_consume, spark, source_dir)
        steps = [pool.submit(split_and_replay)]
        history = sinks.write_and_reload(encoding.encode(merged), _out(spark, source_dir, "encoded_trades"))
        steps.append(pool.submit(analyse, history))
        steps.append(pool.submit(sinks.write_table, encoding.decode(history), _out(spark, source_dir, "readable_trades")))
        stream = consumed.result()
        final = _publish_final(spark, source_dir, history, stream)
        for step in steps:
            step.result()  # a failed step fails the run
    adhoc.register(final.drop("source"))
    trades = read_stored(spark, source_dir, "trades")
    return checks.stage_counts(
        spark,
        [
            ("trades", trades, len(trades.columns)),
            ("merged", merged, len(merged.columns)),
            ("encoded", history, len(history.columns)),
            ("stream", stream, len(stream.columns)),
            ("final", final, len(final.columns) - 1),
        ],
    )
