"""Lossless round trips: feed JSON back to rows, the assembled feed back through
the live job, and the stored roster merged twice."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

import compare as C
from pitchlens import schemas
from pitchlens.operators.events import distinct_events
from pitchlens.operators.headers import first_headers
from pitchlens.plans import archive_queries as aq
from pitchlens.plans.archive import MatchArchive
from pitchlens.sources import tables
from pitchlens.sources.feed_sink import store_feed, write_feed
from pitchlens.streaming import feed as FD
from pitchlens.streaming.live import LiveFeedJob, feed_source


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_serialized_events_parse_back_exactly(spark, base):
    lines = aq.feed_serialize(spark, base).where("kind = 'event'").withColumnRenamed("record_id", "seq")
    parsed = FD.feed_events(FD.parse_feed(lines.select("seq", "value")))
    back = {r.seq: r for r in parsed.collect()}
    source = distinct_events(tables.read_match_events(spark, base)).collect()
    assert len(back) == len(source)
    cols = ["match_id", "team_id", "player_id", "event_id", "sub_event_id", "event_name", "sub_event_name", "match_period", "event_sec", "tags"]
    for row in source:
        got = back[row.event_uid]
        assert got.event_uid == row.event_uid
        for c in cols:
            assert _same(getattr(got, c), getattr(row, c)), (row.event_uid, c)


def test_serialized_headers_parse_back_exactly(spark, base):
    lines = aq.feed_serialize(spark, base).where("kind = 'header'").withColumnRenamed("record_id", "seq")
    parsed = FD.feed_headers(FD.parse_feed(lines.select("seq", "value")))
    back = {r.seq: r for r in parsed.collect()}
    source = first_headers(tables.read_matches(spark, base)).collect()
    assert len(back) == len(source)
    for row in source:
        got = back[row.seq]
        assert (got.match_id, got.status, got.date_utc) == (row.match_id, row.status, row.date_utc)
        assert C._norm(got.teams_data) == C._norm(row.teams_data)


def test_assembled_feed_keeps_its_order_and_feeds_the_live_job(spark, base, scratch_dir):
    a = MatchArchive(spark, base)
    index = aq.feed_from_archives(spark, base)
    positions = [r.feed_pos for r in index.orderBy("feed_pos").collect()]
    assert positions == list(range(1, len(positions) + 1))

    from pitchlens.operators.feed_assembly import assemble_feed

    feed_dir = os.path.join(scratch_dir, "feed")
    assert write_feed(store_feed(assemble_feed(a.events, a.matches)), feed_dir, lines_per_batch=1000, files_per_batch=3) == 3
    files = sorted((os.stat(os.path.join(feed_dir, f)).st_mtime_ns, f) for f in os.listdir(feed_dir) if f.endswith(".parquet"))
    seen = []
    for n in range(0, len(files), 3):  # as a stream takes them: the oldest three at a time
        paths = [os.path.join(feed_dir, f) for _, f in files[n : n + 3]]
        seen.append(sorted(r.seq for r in spark.read.schema(schemas.FEED_LINES).parquet(*paths).collect()))
    assert all(len(batch) == 1000 for batch in seen[:-1]) and sum(seen, []) == positions

    job = LiveFeedJob(spark, a.players, os.path.join(scratch_dir, "job"))
    job.run_available(feed_source(spark, feed_dir))
    rejects = job.feed_rejects().count()
    assert rejects == 0
    kinds = {r.kind: r.n for r in job.feed_parse().groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds["event"] == index.where("kind = 'event'").count()
    assert kinds["header"] == index.where("kind = 'header'").count()
