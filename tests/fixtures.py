"""Small hand-made archives for exact tests.

The golden archive: players 1-7 on the roster with no starting statistics,
player 0 unknown, two matches. Players 2 and 4 swap teams between the
matches, so some pairs meet as teammates and as opponents. Player 7 never
plays.
"""

from __future__ import annotations

import datetime as dt
import os

from pitchlens import schemas

KICKOFF = dt.datetime(2026, 8, 8, 15, 0)

# (match, player, event type, sub-event, tag lists in feed order)
GOLDEN_EVENTS = [
    (100, 1, 8, 80, [[1801], [1801, 302], [1802], [1802, 302]]),
    (100, 1, 1, 10, [[703], [702], [701], [703]]),
    (100, 1, 10, 100, [[1801], [1801, 101], [1802]]),
    (100, 2, 3, 35, [[1801, 101]]),
    (100, 2, 3, 30, [[1802]]),
    (100, 2, 2, 20, [[]]),
    (100, 3, 8, 80, [[1801]]),
    (100, 4, 102, 1020, [[]]),
    (100, 4, 2, 20, [[]]),
    (100, 4, 8, 80, [[302]]),
    (100, 5, 8, 80, [[1801]]),
    (100, 5, 1, 10, [[703], []]),
    (100, 5, 10, 100, [[1801]]),
    (100, 5, 7, 70, [[102]]),
    (100, 0, 8, 80, [[1801]]),
    (101, 1, 8, 80, [[1801]]),
    (101, 2, 8, 80, [[1801]]),
    (101, 2, 1, 10, [[703]]),
    (101, 2, 10, 100, [[1801]]),
    (101, 6, 8, 80, [[1801]]),
    (101, 6, 1, 10, [[703]]),
]

# match -> team -> (lineup, substitutions as (in, out, minute))
GOLDEN_MATCHES = {
    100: {10: ([1, 2], [(3, 2, 60)]), 20: ([4, 5], [])},
    101: {10: ([1, 4], [(6, 4, 90)]), 20: ([2, 5], [])},
}


def player_row(pid: int, name: str | None = None, role: str = "Midfielder", **stats):
    row = {f.name: None for f in schemas.PLAYERS.fields}
    row.update(player_id=pid, name=name or f"Player {pid}", role=role)
    row.update(stats)
    return row


def event_rows(events, first_seq: int = 1, uid_base: int = 1000):
    """Rows of match_events from (match, player, type, sub-event, [tags...]) groups, in order."""
    rows, seq = [], first_seq
    for match_id, player_id, event_id, sub_event_id, tag_lists in events:
        for tags in tag_lists:
            rows.append(
                dict(
                    event_uid=uid_base + seq,
                    seq=seq,
                    match_id=match_id,
                    team_id=None,
                    player_id=player_id,
                    event_id=event_id,
                    sub_event_id=sub_event_id,
                    event_name="e",
                    sub_event_name="s",
                    match_period="1H",
                    event_sec=float(seq),
                    positions=None,
                    tags=[{"id": t} for t in tags],
                )
            )
            seq += 1
    return rows


def match_row(match_id: int, seq: int, teams, status: str = "Played"):
    data = {}
    for side, (team_id, (lineup, subs)) in zip(("home", "away"), teams.items()):
        data[str(team_id)] = dict(
            side=side,
            team_id=team_id,
            formation=dict(
                bench=[],
                lineup=[{"player_id": p} for p in lineup],
                substitutions=None
                if subs is None
                else [{"player_in": i, "player_out": o, "minute": m} for i, o, m in subs],
            ),
        )
    return dict(match_id=match_id, seq=seq, date_utc=KICKOFF, gameweek=1, status=status, teams_data=data)


def write_archive(spark, folder: str, players, matches, events, teams=None) -> str:
    """Write the four archive tables under `folder` and return it."""
    if teams is None:
        teams = [dict(team_id=t, name=f"Team {t}", area=None, city=None) for t in (10, 20)]
    frames = {
        "players": spark.createDataFrame(players, schemas.PLAYERS),
        "teams": spark.createDataFrame(teams, schemas.TEAMS),
        "matches": spark.createDataFrame(matches, schemas.MATCHES),
        "match_events": spark.createDataFrame(events, schemas.MATCH_EVENTS),
    }
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_archive(spark, folder: str) -> str:
    players = [player_row(p) for p in range(1, 8)]
    events = event_rows(GOLDEN_EVENTS)
    matches = [match_row(100, 1, GOLDEN_MATCHES[100]), match_row(101, 15, GOLDEN_MATCHES[101])]
    return write_archive(spark, folder, players, matches, events)
