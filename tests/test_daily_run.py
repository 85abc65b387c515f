import threading

import pytest

from tickflow import schemas
from tickflow.plans import feed_jobs


class FeedStopped(Exception):
    pass


def test_the_feed_is_consumed_while_trades_are_split(spark, fresh_warehouse, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def consume(*_):
        both.wait()
        raise FeedStopped

    monkeypatch.setattr(feed_jobs.jobs, "build_merged_trades", lambda *_: spark.createDataFrame([], schemas.MERGED))
    monkeypatch.setattr(feed_jobs.jobs, "publish_results", lambda *_: None)
    monkeypatch.setattr(feed_jobs, "_split_stored", lambda *_: both.wait())
    monkeypatch.setattr(feed_jobs, "_encode_batch_share", lambda *_: None)
    monkeypatch.setattr(feed_jobs, "_publish_streamed_share", lambda *_: None)
    monkeypatch.setattr(feed_jobs, "_consume", consume)
    with pytest.raises(FeedStopped):
        feed_jobs.daily_trade_run(spark, fresh_warehouse)
