-- Shared definitions for the reference SQL of the live-feed queries (DuckDB).
-- Tables players and feed_lines are views of the same name.
raw AS (
    SELECT seq, value,
           CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' THEN value END AS j
    FROM feed_lines
),
typed AS (
    SELECT seq, value, j,
           coalesce(json_type(j, '$.eventId') IN ('UBIGINT', 'BIGINT'), false) AS int_event,
           coalesce(json_type(j, '$.matchId') IN ('UBIGINT', 'BIGINT'), false) AS int_match,
           coalesce(json_type(j, '$.playerId') IN ('UBIGINT', 'BIGINT'), false) AS int_player,
           coalesce(json_type(j, '$.wyId') IN ('UBIGINT', 'BIGINT'), false) AS int_wy
    FROM raw
),
routed AS (
    SELECT *, CASE WHEN int_event AND int_match AND int_player THEN 'event'
                   WHEN coalesce(json_type(j, '$.eventId'), 'NULL') = 'NULL' AND int_wy THEN 'header' END AS kind
    FROM typed
),
fevents AS (
    SELECT seq,
           CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.id')::BIGINT END AS event_uid,
           json_extract(j, '$.matchId')::BIGINT AS match_id,
           json_extract(j, '$.playerId')::BIGINT AS player_id,
           CASE WHEN json_type(j, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.teamId')::BIGINT END AS team_id,
           json_extract(j, '$.eventId')::INTEGER AS event_id,
           CASE WHEN json_type(j, '$.subEventId') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.subEventId')::INTEGER END AS sub_event_id,
           coalesce(list_filter([t.id FOR t IN json_transform(j, '{"tags": [{"id": "INTEGER"}]}').tags], lambda x: x IS NOT NULL), []::INTEGER[]) AS ids
    FROM routed WHERE kind = 'event'
),
hdr_lines AS (
    SELECT seq, json_extract(j, '$.wyId')::BIGINT AS match_id, j FROM routed WHERE kind = 'header'
),
first_hdr AS (
    SELECT * FROM hdr_lines QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY seq) = 1
),
closes AS (
    SELECT h.match_id, h.seq AS header_seq,
           (SELECT min(l.seq) FROM hdr_lines l WHERE l.seq > h.seq AND l.match_id <> h.match_id) AS closed_by_seq
    FROM first_hdr h
),
first_del AS (
    SELECT * FROM fevents
    QUALIFY row_number() OVER (PARTITION BY event_uid, CASE WHEN event_uid IS NULL THEN seq END ORDER BY seq) = 1
),
counted AS (
    SELECT * FROM first_del WHERE player_id IN (SELECT player_id FROM players)
),
cflags AS (
    SELECT
        event_uid, seq, match_id, player_id, event_id,
        event_id = 8 AND list_contains(ids, 302) AS kp,
        event_id = 8 AND list_contains(ids, 302) AND list_contains(ids, 1801) AS akp,
        event_id = 8 AND NOT list_contains(ids, 302) AND (list_contains(ids, 1801) OR list_contains(ids, 1802)) AS np,
        event_id = 8 AND NOT list_contains(ids, 302) AND list_contains(ids, 1801) AS anp,
        event_id = 1 AND list_contains(ids, 701) AS dl,
        event_id = 1 AND NOT list_contains(ids, 701) AND list_contains(ids, 702) AS dn,
        event_id = 1 AND NOT list_contains(ids, 701) AND NOT list_contains(ids, 702) AND list_contains(ids, 703) AS dw,
        event_id = 3 AS fk,
        event_id = 3 AND list_contains(ids, 1801) AS efk,
        event_id = 3 AND coalesce(sub_event_id = 35, false) AS pen,
        event_id = 3 AND coalesce(sub_event_id = 35, false) AND list_contains(ids, 101) AS peng,
        event_id = 10 AS sh,
        event_id = 10 AND list_contains(ids, 1801) AND list_contains(ids, 101) AS shg,
        event_id = 10 AND list_contains(ids, 1801) AND NOT list_contains(ids, 101) AS sot,
        event_id = 2 AS foul,
        event_id = 102 OR list_contains(ids, 102) AS og
    FROM counted
),
ccounters AS (
    SELECT match_id, player_id,
        count_if(np)::BIGINT AS normal_passes, count_if(kp)::BIGINT AS key_passes,
        count_if(anp)::BIGINT AS acc_normal_passes, count_if(akp)::BIGINT AS acc_key_passes,
        count_if(dw)::BIGINT AS duels_won, count_if(dn)::BIGINT AS duels_neutral, count_if(dl)::BIGINT AS duels_lost,
        (count_if(dw) + count_if(dn) + count_if(dl))::BIGINT AS total_duels,
        count_if(fk)::BIGINT AS total_kicks, count_if(efk)::BIGINT AS effective_kicks,
        count_if(pen)::BIGINT AS penalties, count_if(peng)::BIGINT AS penalty_goals,
        count_if(sh)::BIGINT AS total_shots, count_if(shg)::BIGINT AS shot_goals, count_if(sot)::BIGINT AS shots_on_target,
        count_if(foul)::BIGINT AS fouls, count_if(og)::BIGINT AS own_goals
    FROM cflags GROUP BY match_id, player_id
),
cratios AS (
    SELECT c.*,
        CASE WHEN normal_passes + 2 * key_passes = 0 THEN 0.0
             ELSE (acc_normal_passes + 2 * acc_key_passes)::DOUBLE / (normal_passes + 2 * key_passes)::DOUBLE END AS pass_acc,
        CASE WHEN total_duels = 0 THEN 0.0 ELSE (duels_won + 0.5::DOUBLE * duels_neutral) / total_duels::DOUBLE END AS duel_eff,
        CASE WHEN total_kicks = 0 THEN 0.0 ELSE (effective_kicks + penalties)::DOUBLE / total_kicks::DOUBLE END AS fkick_eff,
        CASE WHEN total_shots = 0 THEN 0.0 ELSE (shot_goals + 0.5::DOUBLE * shots_on_target) / total_shots::DOUBLE END AS shots_eff
    FROM ccounters c
),
close_counts AS (
    SELECT c.match_id, c.header_seq, c.closed_by_seq,
           count(DISTINCT CASE WHEN c.closed_by_seq IS NULL OR e.seq < c.closed_by_seq THEN e.event_uid END)::BIGINT AS on_time,
           count(DISTINCT CASE WHEN e.seq > c.closed_by_seq THEN e.event_uid END)::BIGINT AS late
    FROM closes c LEFT JOIN first_del e ON e.match_id = c.match_id
    GROUP BY c.match_id, c.header_seq, c.closed_by_seq
),
rated_matches AS (
    SELECT match_id, header_seq, closed_by_seq FROM close_counts WHERE on_time > 0
),
entries AS (
    SELECT h.match_id, r.header_seq,
           json_transform(e.value, '{"teamId": "BIGINT", "formation": {"lineup": [{"playerId": "BIGINT"}], "substitutions": [{"playerIn": "BIGINT", "playerOut": "BIGINT", "minute": "INTEGER"}]}}') AS entry
    FROM first_hdr h JOIN rated_matches r USING (match_id), json_each(h.j, '$.teamsData') e
),
entry_subs AS (
    SELECT match_id, entry.teamId AS team_id, s.pos, s.sub
    FROM entries, LATERAL (
        SELECT i - 1 AS pos, entry.formation.substitutions[i] AS sub
        FROM range(1, coalesce(len(entry.formation.substitutions), 0) + 1) r(i)
    ) s
),
entry_lineup AS (
    SELECT match_id, entry.teamId AS team_id, unnest(entry.formation.lineup).playerId AS player_id FROM entries
),
parts AS (
    SELECT DISTINCT p.match_id, p.team_id, p.player_id
    FROM (
        SELECT match_id, team_id, player_id FROM entry_lineup
        UNION SELECT match_id, team_id, sub.playerIn FROM entry_subs
        UNION SELECT match_id, team_id, sub.playerOut FROM entry_subs
    ) p
    WHERE p.player_id IS NOT NULL AND p.player_id IN (SELECT player_id FROM players)
),
named AS (
    SELECT p.match_id, p.team_id, p.player_id,
           max(CASE WHEN s.sub.playerIn = p.player_id OR s.sub.playerOut = p.player_id THEN s.pos END) AS pos_any
    FROM parts p LEFT JOIN entry_subs s ON s.match_id = p.match_id AND s.team_id = p.team_id
    GROUP BY p.match_id, p.team_id, p.player_id
),
weights AS (
    SELECT n.match_id, n.team_id, n.player_id,
           CASE WHEN n.pos_any IS NULL THEN 1.05::DOUBLE ELSE s.sub.minute / 90.0::DOUBLE END AS weight
    FROM named n LEFT JOIN entry_subs s ON s.match_id = n.match_id AND s.team_id = n.team_id AND s.pos = n.pos_any
),
window_counters AS (
    SELECT f.match_id, f.player_id,
        count_if(np)::BIGINT AS normal_passes, count_if(kp)::BIGINT AS key_passes,
        count_if(anp)::BIGINT AS acc_normal_passes, count_if(akp)::BIGINT AS acc_key_passes,
        count_if(dw)::BIGINT AS duels_won, count_if(dn)::BIGINT AS duels_neutral, count_if(dl)::BIGINT AS duels_lost,
        (count_if(dw) + count_if(dn) + count_if(dl))::BIGINT AS total_duels,
        count_if(fk)::BIGINT AS total_kicks, count_if(efk)::BIGINT AS effective_kicks,
        count_if(pen)::BIGINT AS penalties, count_if(peng)::BIGINT AS penalty_goals,
        count_if(sh)::BIGINT AS total_shots, count_if(shg)::BIGINT AS shot_goals, count_if(sot)::BIGINT AS shots_on_target,
        count_if(foul)::BIGINT AS fouls, count_if(og)::BIGINT AS own_goals
    FROM cflags f JOIN rated_matches r ON r.match_id = f.match_id AND (r.closed_by_seq IS NULL OR f.seq < r.closed_by_seq)
    GROUP BY f.match_id, f.player_id
),
sscores AS (
    SELECT w.match_id, w.player_id, w.team_id, r.header_seq,
        coalesce(c.normal_passes, 0) AS normal_passes, coalesce(c.key_passes, 0) AS key_passes,
        coalesce(c.acc_normal_passes, 0) AS acc_normal_passes, coalesce(c.acc_key_passes, 0) AS acc_key_passes,
        CASE WHEN coalesce(c.normal_passes, 0) + 2 * coalesce(c.key_passes, 0) = 0 THEN 0.0
             ELSE (c.acc_normal_passes + 2 * c.acc_key_passes)::DOUBLE / (c.normal_passes + 2 * c.key_passes)::DOUBLE END AS pass_acc,
        coalesce(c.duels_won, 0) AS duels_won, coalesce(c.duels_neutral, 0) AS duels_neutral,
        coalesce(c.duels_lost, 0) AS duels_lost, coalesce(c.total_duels, 0) AS total_duels,
        CASE WHEN coalesce(c.total_duels, 0) = 0 THEN 0.0 ELSE (c.duels_won + 0.5::DOUBLE * c.duels_neutral) / c.total_duels::DOUBLE END AS duel_eff,
        coalesce(c.total_kicks, 0) AS total_kicks, coalesce(c.effective_kicks, 0) AS effective_kicks,
        coalesce(c.penalties, 0) AS penalties, coalesce(c.penalty_goals, 0) AS penalty_goals,
        CASE WHEN coalesce(c.total_kicks, 0) = 0 THEN 0.0 ELSE (c.effective_kicks + c.penalties)::DOUBLE / c.total_kicks::DOUBLE END AS fkick_eff,
        coalesce(c.total_shots, 0) AS total_shots, coalesce(c.shot_goals, 0) AS shot_goals,
        coalesce(c.shots_on_target, 0) AS shots_on_target,
        CASE WHEN coalesce(c.total_shots, 0) = 0 THEN 0.0 ELSE (c.shot_goals + 0.5::DOUBLE * c.shots_on_target) / c.total_shots::DOUBLE END AS shots_eff,
        coalesce(c.fouls, 0) AS fouls, coalesce(c.own_goals, 0) AS own_goals,
        w.weight
    FROM weights w JOIN rated_matches r USING (match_id) LEFT JOIN window_counters c USING (match_id, player_id)
),
sperf AS (
    SELECT s.*, (s.pass_acc + s.duel_eff + s.fkick_eff + s.shots_on_target::DOUBLE) / 4.0::DOUBLE * s.weight AS contrib
    FROM sscores s
),
sperf2 AS (
    SELECT s.*, s.contrib - (0.005::DOUBLE * s.fouls + 0.05::DOUBLE * s.own_goals) AS perf FROM sperf s
),
srating_lists AS (
    SELECT p.*, coalesce(pl.rating, 0.5::DOUBLE) AS start_rating,
           list(p.perf) OVER (PARTITION BY p.player_id ORDER BY p.header_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS perfs
    FROM sperf2 p JOIN players pl USING (player_id)
),
sratings AS (
    SELECT r.* EXCLUDE (perfs, start_rating),
           list_reduce(r.perfs[1:len(r.perfs) - 1], lambda a, x: (a + x) / 2.0::DOUBLE, r.start_rating) AS rating_before,
           list_reduce(r.perfs, lambda a, x: (a + x) / 2.0::DOUBLE, r.start_rating) AS rating
    FROM srating_lists r
),
schanges AS (
    SELECT match_id, team_id, player_id, rating - rating_before AS change FROM sratings
),
spairs AS (
    SELECT a.match_id, a.player_id AS p1, b.player_id AS p2,
           CASE WHEN a.team_id = b.team_id THEN 'teammate' ELSE 'opponent' END AS relation,
           abs((a.change + b.change) / 2.0::DOUBLE) AS magnitude, a.change AS d1, b.change AS d2
    FROM schanges a JOIN schanges b ON a.match_id = b.match_id AND a.player_id <> b.player_id
),
schem AS (
    SELECT p1, p2,
           0.5::DOUBLE + sum(CASE WHEN relation = 'teammate' THEN sign(d1) * sign(d2) * magnitude
                                  ELSE -sign(d1) * sign(d2) * magnitude END) AS chemistry,
           count(*)::BIGINT AS shared_matches, count_if(relation = 'teammate')::BIGINT AS teammate_matches
    FROM spairs GROUP BY p1, p2
)
