"""The live job gives the same final results however the feed is cut into
micro-batches, after a stop and restart, and when a batch is retried."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare as C
from pitchlens import schemas
from pitchlens.plans.reference_sql import reference_sql
from pitchlens.sources import tables
from pitchlens.streaming import live, live_queries
from pitchlens.streaming.feed import parse_feed
from pitchlens.streaming.live import LiveFeedJob, feed_source

CHECKED = {
    "stream_match_ratings": "match_ratings",
    "stream_pair_chemistry": "pair_chemistry",
    "stream_player_profiles": "player_profiles",
    "stream_match_close": "match_close",
    "stream_match_metrics": "match_metrics",
    "stream_metric_updates": "metric_updates",
    "late_events": "late_events",
    "feed_rejects": "feed_rejects",
    "live_match_preview": "match_previews",
}


def land(spark, base: str, landing: str, pieces: int, first: int = 0, last: int | None = None) -> None:
    """Copy the feed into `pieces` files of consecutive lines; write pieces [first, last)."""
    rows = tables.read_feed_lines(spark, base).orderBy("seq").collect()
    size = -(-len(rows) // pieces)
    os.makedirs(landing, exist_ok=True)
    last = pieces if last is None else last
    for i in range(first, last):
        part = rows[i * size : (i + 1) * size]
        table = pa.table(
            {"seq": pa.array([r.seq for r in part], pa.int64()), "value": pa.array([r.value for r in part], pa.string())}
        )
        path = os.path.join(landing, f"feed-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def check_against_reference(spark, job: LiveFeedJob, base: str) -> None:
    con = C.duck_connection(base)
    for name, method in CHECKED.items():
        df = getattr(job, method)()
        cols = df.columns
        assert C.diff(C.spark_rows(df, cols), C.duck_rows(con, reference_sql(name), cols)) == [], name


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _feed_file(path, lines, stamp):
    table = pa.table(
        {"seq": pa.array([s for s, _ in lines], pa.int64()), "value": pa.array([v for _, v in lines], pa.string())}
    )
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_last_match_is_rated_only_after_the_flush(spark, scratch_dir):
    # A made-up feed: two one-player matches, the second header in a later batch.
    def header(wy, players):
        lineup = [{"playerId": p} for p in players]
        return json.dumps({"wyId": wy, "status": "Played", "dateutc": "2027-05-26 15:45:00",
                           "teamsData": {"1": {"side": "home", "teamId": 1, "formation": {"lineup": lineup[:1], "substitutions": []}},
                                         "2": {"side": "away", "teamId": 2, "formation": {"lineup": lineup[1:], "substitutions": "null"}}}})

    def event(uid, wy, player, tags):
        return json.dumps({"id": uid, "eventId": 8, "subEventId": 85, "playerId": player, "matchId": wy,
                           "teamId": 1, "tags": [{"id": t} for t in tags]})

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _feed_file(os.path.join(landing, "a.parquet"), [(1, header(10, [1, 2])), (2, event(100, 10, 1, [1801])), (3, "{not json")], 1_700_000_000)
    _feed_file(os.path.join(landing, "b.parquet"), [(4, header(20, [1, 2])), (5, event(101, 20, 2, [1802])), (6, event(100, 10, 1, [1801]))], 1_700_000_001)
    players = spark.createDataFrame(
        [{"player_id": 1, "name": "A"}, {"player_id": 2, "name": "B"}], schemas.PLAYERS
    )
    job = LiveFeedJob(spark, players, os.path.join(scratch_dir, "job"))
    query = job.start(feed_source(spark, landing, max_files_per_trigger=1), available_now=True)
    query.awaitTermination()
    rated = {(r.match_id, r.player_id) for r in job.match_ratings().collect()}
    assert rated == {(10, 1), (10, 2)}
    job.flush()
    rated = {(r.match_id, r.player_id) for r in job.match_ratings().collect()}
    assert rated == {(10, 1), (10, 2), (20, 1), (20, 2)}
    close = {r.match_id: r for r in job.match_close().collect()}
    assert close[10].closed_by_seq == 4 and close[10].late == 0 and close[10].on_time == 1  # the late copy is no new event
    assert close[20].closed_by_seq is None and close[20].rated
    assert [r.seq for r in job.late_events().collect()] == []
    assert [r.seq for r in job.feed_rejects().collect()] == [3]


def _event(uid, match, player, tag=1801):
    return json.dumps({"id": uid, "eventId": 8, "playerId": player, "matchId": match, "teamId": 1, "tags": [{"id": tag}]})


def _header(match, players):
    lineup = [{"playerId": p} for p in players]
    return json.dumps({"wyId": match, "teamsData": {"1": {"side": "home", "teamId": 1, "formation": {"lineup": lineup}}}})


def test_only_whole_objects_are_lines_of_the_feed(spark):
    event, header = _event(5, 1, 2), _header(1, [2])
    # Made-up damage: text around an object, quotes of the wrong kind, a mistyped id.
    lines = {1: event + "\r", 2: "\t" + event + "\n", 3: f" {header} ", 4: event + event, 5: f"{event},{event}", 6: event + "x",
             7: event.replace('"', "'"), 8: '{"eventId": "x", "wyId": 7}', 9: '{"eventId": null, "wyId": 7}', 10: "[1]", 11: "", 12: event[:-1],
             13: '{"wyId": 7, "teamsData": {"1": {"formation": {"substitutions": "null"}}}}', 14: event + ',"x":1', 15: event + ',"line":' + event,
         16: event.replace('"teamId": 1', '"eventSec": NaN'), 17: event.replace('"teamId": 1', '"eventSec": Infinity')}
    parsed = parse_feed(spark.createDataFrame(list(lines.items()), schemas.FEED_LINES))
    got = {r.seq: r.kind for r in parsed.collect()}
    assert got == {**dict.fromkeys(lines), 1: "event", 2: "event", 3: "header", 9: "header", 13: "header"}


@pytest.mark.parametrize("cut", [0, 4])
def test_an_id_counts_for_the_match_that_named_it_first(spark, scratch_dir, cut):
    # A made-up feed: id 100 comes again under another match, and match 30 has no event with an id.
    lines = list(enumerate([_header(10, [1]), _event(100, 10, 1), _header(20, [1]), _event(101, 20, 1), _event(100, 20, 1, 1802),
                            _header(30, [1]), _event(None, 30, 1)], 1))
    for n, part in enumerate((lines[:cut], lines[cut:])):
        _feed_file(os.path.join(scratch_dir, f"{n}.parquet"), part, 1_700_000_000 + n)
    players = spark.createDataFrame([{"player_id": 1, "name": "A"}], schemas.PLAYERS)
    job = LiveFeedJob(spark, players, os.path.join(scratch_dir, "job"))
    job.run_available(feed_source(spark, os.path.join(scratch_dir, "*.parquet"), max_files_per_trigger=1))
    assert {(r.match_id, r.normal_passes, r.acc_normal_passes) for r in job.match_metrics().collect()} >= {(10, 1, 1), (20, 1, 1)}
    rated = {r.match_id for r in job.match_close().collect() if r.rated}
    assert rated == {r.match_id for r in job.match_ratings().collect()} == {10, 20}


def test_queries_take_in_what_the_feed_has_gained(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed_lines.parquet")
    os.makedirs(feed)
    spark.createDataFrame([{"player_id": 1, "name": "A"}], schemas.PLAYERS).write.parquet(os.path.join(scratch_dir, "players.parquet"))
    _feed_file(os.path.join(feed, "a.parquet"), [(1, _header(10, [1])), (2, _event(100, 10, 1))], 1_700_000_000)
    assert live_queries.feed_parse(spark, scratch_dir).count() == 2
    _feed_file(os.path.join(feed, "b.parquet"), [(3, _header(20, [1])), (4, _event(101, 20, 1))], 1_700_000_001)
    assert live_queries.feed_parse(spark, scratch_dir).count() == 4
    assert live_queries.stream_match_ratings(spark, scratch_dir).count() == 2
    _feed_file(os.path.join(feed, "a.parquet"), [(1, _header(10, [1]))], 1_700_000_002)
    assert live_queries.feed_parse(spark, scratch_dir).count() == 3


def test_large_batches_are_parsed_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "LINES_PER_TASK", 10)
    players = spark.createDataFrame([], schemas.PLAYERS)
    job = live.LiveFeedJob(spark, players, scratch_dir)
    # Made-up lines that hold no record.
    job.process_batch(spark.range(1, 601).selectExpr("id AS seq", "'{}' AS value"), 0)
    assert job.feed_rejects().count() == 600
    parsed = spark.read.parquet(job.path("parsed", 0))
    assert parsed.select("_metadata.file_path").distinct().count() > 50
