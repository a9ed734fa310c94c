"""A season replayed from its archive, carried over into the live feed, and corrected afterwards."""

from __future__ import annotations

import os

import compare as C
from pitchlens.operators.headers import first_headers
from pitchlens.plans.archive import MatchArchive
from pitchlens.plans.reference_sql import reference_sql
from pitchlens.sources import tables
from pitchlens.streaming.archiving import append_round
from pitchlens.streaming.live import LiveFeedJob, exact_glob, feed_source
from pitchlens.streaming.replay import replay_season, replayed_ratings
from pitchlens.streaming.state import StateTable


def feed_of(spark, base):
    return feed_source(spark, exact_glob(tables.table_path(base, "feed_lines")))


def test_a_replay_in_batches_equals_the_reference(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    job = replay_season(MatchArchive(spark, base), lines_per_batch=13_000, files_per_batch=3)
    batches = job.batch_progress().orderBy("batch_id").collect()
    assert [b.lines for b in batches[:-1]] == [13_000] * (len(batches) - 1) and len(batches) == 3
    assert [b.max_seq for b in batches] == sorted(b.max_seq for b in batches)
    got = replayed_ratings(job)
    want = C.duck_rows(C.duck_connection(base), reference_sql("archive_replay"), got.columns)
    assert C.diff(C.spark_rows(got, got.columns), want) == []


def test_a_round_is_archived_once(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "odd")
    job = LiveFeedJob(spark, tables.read_players(spark, base), os.path.join(scratch_dir, "job"))
    job.run_available(feed_of(spark, base))
    for name in ("matches", "match_events"):
        tables.read_table(spark, base, name).write.parquet(tables.table_path(scratch_dir, name))
    added = append_round(job, scratch_dir)
    columns = added.columns
    want = C.duck_rows(C.duck_connection(base), reference_sql("archive_live_round"), columns)
    assert C.diff(C.spark_rows(added, columns), want) == []
    sizes = [tables.read_table(spark, scratch_dir, name).count() for name in ("matches", "match_events")]
    assert append_round(job, scratch_dir).count() == 0
    assert sizes == [tables.read_table(spark, scratch_dir, name).count() for name in ("matches", "match_events")]
    # The season's batch jobs now rate the live matches too.
    live = {r.match_id for r in job.match_ratings().select("match_id").distinct().collect()}
    assert live <= {r.match_id for r in first_headers(tables.read_matches(spark, scratch_dir)).collect()}
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count() >= job.feed_rejects().count()


def test_a_state_table_reads_no_more_after_many_batches(spark, scratch_dir):
    start = spark.createDataFrame([(k, 0) for k in range(5)], "k long, v long")
    table, values, done = StateTable(spark, scratch_dir, start, ["k"], every=4), dict.fromkeys(range(5), 0), []
    for batch in range(14):
        changes = {batch % 7: batch, batch % 3: batch * 10}
        values |= changes
        table.write(spark.createDataFrame(list(changes.items()), "k long, v long").coalesce(1), batch, done)
        done.append(batch)
        folders = {os.path.dirname(f) for f in table.after(done).inputFiles()}
        assert len(folders) <= 4
    assert {r.k: r.v for r in table.after(done).collect()} == values
    # A retried batch replaces its own changes.
    table.write(spark.createDataFrame([(0, -1)], "k long, v long"), 13, done[:-1])
    assert {r.k: r.v for r in table.after(done).collect()}[0] == -1
