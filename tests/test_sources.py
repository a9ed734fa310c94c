"""File sources round-trip to the tables, and keyed lookups behave as joins."""

from __future__ import annotations

import csv
import json
import os

import compare as C
from pitchlens import schemas
from pitchlens.operators.events import distinct_events
from pitchlens.operators.headers import first_headers
from pitchlens.operators.lookups import keyed_update, pair_lookup, player_lookup
from pitchlens.plans import archive_queries as aq
from pitchlens.sources import files, tables


def test_roster_and_teams_csv(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "odd")
    players = tables.read_players(spark, base)
    path = os.path.join(scratch_dir, "players.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([n for n, _ in files.ROSTER_CSV_COLUMNS])
        for r in players.collect():
            d = r.asDict()
            d["Id"], d["birthArea"], d["passportArea"] = d["player_id"], d["birth_area"], d["passport_area"]
            d["birthDate"] = d["birth_date"].strftime("%Y-%m-%d %H:%M:%S") if d["birth_date"] else None
            w.writerow(["" if d[n] is None else d[n] for n, _ in files.ROSTER_CSV_COLUMNS])
    back = files.read_players_csv(spark, path)
    # CSV cannot tell an empty name from a missing one, so compare ids and numbers.
    cols = ["player_id", "height", "weight", "fouls", "goals", "pass_acc", "num_key_pass", "rating", "birth_date"]
    assert C.diff(C.spark_rows(back, cols), C.spark_rows(players, cols)) == []

    # A made-up roster row that stops after the attribute columns.
    short = os.path.join(scratch_dir, "short.csv")
    with open(short, "w") as fh:
        fh.write("name,birthArea,birthDate,foot,role,height,passportArea,weight,Id\n")
        fh.write("Ana Test,Somewhere,1990-01-01 00:00:00,left,Forward,180,Somewhere,75,42\n")
    row = files.read_players_csv(spark, short).collect()[0]
    assert row.player_id == 42 and row.rating is None and row.fouls is None
    profile = aq.PR.profile_defaults(files.read_players_csv(spark, short)).collect()[0]
    assert profile.rating == 0.5 and profile.fouls == 0

    # Made-up teams, one without a name.
    teams = os.path.join(scratch_dir, "teams.csv")
    with open(teams, "w") as fh:
        fh.write("name,Id\nNorth End,7\n,8\n")
    assert sorted(tuple(r) for r in files.read_teams_csv(spark, teams).collect()) == [(7, "North End"), (8, None)]


def test_json_line_archives(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    lines = aq.feed_serialize(spark, base).collect()
    events = sorted((r for r in lines if r.kind == "event"), key=lambda r: r.record_id)
    headers = sorted((r for r in lines if r.kind == "header"), key=lambda r: r.record_id)
    ev_path = os.path.join(scratch_dir, "events.json")
    with open(ev_path, "w") as fh:
        fh.write("\r\n".join(r.value for r in events))
    mt_path = os.path.join(scratch_dir, "matches.json")
    with open(mt_path, "w") as fh:
        fh.write("\n".join(r.value for r in headers))

    ev = files.read_event_archive_json(spark, ev_path)
    assert [r.event_uid for r in ev.orderBy("seq").collect()] == [r.record_id for r in events]
    cols = ["event_uid", "match_id", "player_id", "event_id", "sub_event_id", "event_sec", "tags"]
    want = distinct_events(tables.read_match_events(spark, base))
    assert C.diff(C.spark_rows(ev, cols), C.spark_rows(want, cols)) == []

    mt = files.read_match_archive_json(spark, mt_path)
    cols = ["match_id", "status", "date_utc", "teams_data"]
    assert C.diff(C.spark_rows(mt, cols), C.spark_rows(first_headers(tables.read_matches(spark, base)), cols)) == []


def test_lookups_and_keyed_update(spark):
    chem = spark.createDataFrame([(1, 2, 0.7), (2, 1, 0.7)], "p1 long, p2 long, chemistry double")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "p1 long, p2 long")
    assert sorted(tuple(r) for r in pair_lookup(chem, pairs).collect()) == [(1, 2, 0.7), (1, 3, 0.5)]
    base = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "player_id long, fouls long, name string")
    upd = spark.createDataFrame([(2, 25)], "player_id long, fouls long")
    assert sorted(tuple(r) for r in keyed_update(base, upd, ["player_id"]).collect()) == [(1, 10, "a"), (2, 25, "b")]
    ids = spark.createDataFrame([(2,), (2,), (9,)], "player_id long")
    assert [r.player_id for r in player_lookup(base, ids).collect()] == [2]
    assert schemas.PROFILE_COLUMNS[0] == "player_id"
