import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tickflow.operators import encoding
from tickflow.schemas import FEED_MESSAGE, MERGED, MERGED_COLUMNS, TRADE_FEED
from tickflow.sources import sinks
from tickflow.streaming import feed, monitors


def _message(i, ticker="STK001", quantity=100):
    # Invented trades, made up for the test.
    return json.dumps(
        {
            "transaction_id": 1000 + i,
            "timestamp": "2024-11-05",
            "customer_id": 7,
            "stock_ticker": ticker,
            "transaction_type": "BUY",
            "quantity": quantity,
            "average_trade_size": 1.5,
            "customer_account_type": "Retail",
            "day_name": "Tuesday",
            "is_weekend": False,
            "is_holiday": False,
            "stock_liquidity_tier": "Low",
            "stock_sector": "Energy",
            "stock_industry": "Oil & Gas",
            "stock_price": 2.5,
            "total_trade_amount": 2.5 * quantity,
        }
    )


def _write_feed(spark, folder, name, offsets_and_values):
    ts = dt.datetime(2024, 11, 5, 9, 30)
    rows = [(o, ts, v) for o, v in offsets_and_values]
    spark.createDataFrame(rows, TRADE_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_markers_dropped_bad_values_quarantined_and_restart_adds_nothing(spark, fresh_warehouse):
    topic = os.path.join(fresh_warehouse, "topic")
    sink, ckpt = f"{fresh_warehouse}/encoded", f"{fresh_warehouse}/ckpt"
    bad_ckpt = f"{fresh_warehouse}/ckpt_bad"
    first = [(0, _message(0)), (1, '"EOS"'), (2, _message(2, "stk004", 6000)), (3, '{"transaction_id": 5, "times')]
    _write_feed(spark, topic, "part1", first)

    def consume():
        parsed = feed.parse_messages(feed.read_feed_stream(spark, f"{topic}/*"))
        feed.run_to_files(feed.quarantine(parsed), f"{fresh_warehouse}/bad", bad_ckpt)
        feed.run_to_files(feed.encode_messages(parsed), sink, ckpt)
        return spark.read.parquet(sink)

    out = consume()
    assert sorted(r.msg_offset for r in out.collect()) == [0, 2]
    assert [r.msg_offset for r in spark.read.parquet(f"{fresh_warehouse}/bad").collect()] == [3]
    row2 = out.where("msg_offset = 2").first()
    assert row2.stock_ticker == -1 and row2.quantity == 6000.0

    # A restart with nothing new adds no row; new messages after the marker are kept.
    assert consume().count() == 2
    _write_feed(spark, topic, "part2", [(4, _message(4)), (5, '"EOS"'), (6, _message(0))])
    out = consume()
    assert sorted(r.msg_offset for r in out.collect()) == [0, 2, 4, 6]


def test_stream_encoding_equals_batch_encoding(spark, fresh_warehouse):
    topic = os.path.join(fresh_warehouse, "topic")
    values = [(i, _message(i, ticker=t)) for i, t in enumerate(["STK001", " STK002", "STK020", None])]
    _write_feed(spark, topic, "part1", values)
    parsed = feed.parse_messages(feed.read_feed_stream(spark, f"{topic}/*"))
    feed.run_to_files(feed.encode_messages(parsed), f"{fresh_warehouse}/enc", f"{fresh_warehouse}/c")
    streamed = spark.read.parquet(f"{fresh_warehouse}/enc").drop("msg_offset")
    batch_rows = spark.createDataFrame(
        [(v,) for _, v in values], "value string"
    ).select(F.from_json("value", FEED_MESSAGE, feed.PARSE_OPTIONS).alias("m")).select(
        *[F.col(f"m.{c}").alias(c) for c in MERGED_COLUMNS]
    ).withColumn("timestamp", F.to_date("timestamp"))
    batch = encoding.encode(batch_rows.select(*[F.col(f.name).cast(f.dataType) for f in MERGED.fields]))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_latest_keeps_top_k_across_batches(spark, fresh_warehouse):
    topic = os.path.join(fresh_warehouse, "topic")
    _write_feed(spark, topic, "part1", [(i, _message(i)) for i in range(5)])
    path, ckpt = f"{fresh_warehouse}/latest", f"{fresh_warehouse}/c"

    def run():
        rows = feed.trade_rows(feed.parse_messages(feed.read_feed_stream(spark, f"{topic}/*")))
        monitors.run_per_batch(rows, path, ckpt, monitors.latest_step(3))
        return [(r.position, r.msg_offset) for r in monitors.read_latest(spark, path, 3).collect()]

    assert run() == [(1, 4), (2, 3), (3, 2)]
    _write_feed(spark, topic, "part2", [(7, _message(7)), (1, _message(1))])
    assert run() == [(1, 7), (2, 4), (3, 3)]


def test_stateful_dedup_keeps_first_delivery_across_batches_and_restarts(spark, fresh_warehouse):
    topic = os.path.join(fresh_warehouse, "topic")
    _write_feed(spark, topic, "part1", [(0, _message(1)), (1, _message(2)), (2, _message(1))])
    path, ckpt = f"{fresh_warehouse}/dedup", f"{fresh_warehouse}/c"

    def run():
        rows = feed.trade_rows(feed.parse_messages(feed.read_feed_stream(spark, f"{topic}/*")))
        monitors.run_dedup(rows, path, ckpt)
        return sorted((r.transaction_id, r.msg_offset) for r in spark.read.parquet(path).collect())

    assert run() == [(1001, 0), (1002, 1)]
    assert run() == [(1001, 0), (1002, 1)]  # a restart with nothing new adds nothing
    _write_feed(spark, topic, "part2", [(3, _message(2)), (4, _message(3)), (5, _message(3))])
    assert run() == [(1001, 0), (1002, 1), (1003, 4)]


def test_odd_messages(spark):
    """Made-up values: which are quarantined, and what the others hold."""
    good = {
        0: '{"transaction_id": 7, "timestamp": "n/a", "quantity": 3}\n',
        1: '{"transaction_id": 7, "customer_id": 5.0, "quantity": "3"}',
        2: '\t{"transaction_id": 7, "quantity": 1e300, "stock_price": NaN, "is_holiday": true}',
    }
    bad = {3: '{"a": 1}{"b": 2}', 4: '{"a": 1}, {"b": 2}', 5: '{"a": ', 6: "[1]", 7: "7", 8: "", 9: '{"a": 1} x'}
    rows = [(k, None, v) for k, v in {**good, **bad, 10: '"EOS"\n'}.items()]
    parsed = feed.parse_messages(spark.createDataFrame(rows, "msg_offset long, arrival_ts timestamp, value string"))
    assert {r.msg_offset: r.value for r in feed.quarantine(parsed).collect()} == bad
    got = {r.msg_offset: r for r in feed.trade_rows(parsed).collect()}
    assert set(got) == set(good) and all(r.transaction_id == 7 for r in got.values())
    assert got[0].timestamp is None and got[0].quantity == 3
    assert got[1].customer_id == 5 and got[1].quantity == 3
    assert got[2].stock_price is None and got[2].is_holiday is True


def test_replaced_results_are_removed_while_a_query_runs(spark, fresh_warehouse):
    topic = os.path.join(fresh_warehouse, "topic")
    for i in range(6):
        _write_feed(spark, topic, "part1", [(i, _message(i))])
    rows = feed.trade_rows(feed.parse_messages(feed.read_feed_stream(spark, f"{topic}/*", max_files_per_trigger=1)))

    def folders(name):
        return [f for f in os.listdir(f"{fresh_warehouse}/{name}") if not f.startswith((".", "_"))]

    for name, seconds, left in [("at_once", 0, 1), ("later", 600, 6)]:
        counts, latest = f"{name}_counts", f"{name}_latest"
        monitors.run_complete(
            monitors.volume_by_ticker(rows), f"{fresh_warehouse}/{counts}", f"{fresh_warehouse}/c/{counts}", readable_seconds=seconds
        )
        monitors.run_per_batch(
            rows, f"{fresh_warehouse}/{latest}", f"{fresh_warehouse}/c/{latest}", monitors.latest_step(4), readable_seconds=seconds
        )
        assert len(folders(counts)) == left and len(folders(latest)) == left
        assert sinks.read_current(spark, f"{fresh_warehouse}/{counts}").first().trade_count == 6
        assert [r.msg_offset for r in monitors.read_latest(spark, f"{fresh_warehouse}/{latest}", 4).collect()] == [5, 4, 3, 2]

    # Another run removes nothing that it hasn't written itself.
    _write_feed(spark, topic, "part1", [(6, _message(6))])
    monitors.run_complete(
        monitors.volume_by_ticker(rows), f"{fresh_warehouse}/later_counts", f"{fresh_warehouse}/c/later_counts", readable_seconds=0
    )
    assert len(folders("later_counts")) == 7
