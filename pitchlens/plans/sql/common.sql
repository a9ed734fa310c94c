-- Shared definitions for the reference SQL of the archive queries (DuckDB).
-- Tables players, teams, matches and match_events are views of the same name.
ev AS (
    SELECT DISTINCT * FROM match_events
),
clean AS (
    SELECT * FROM ev WHERE player_id IN (SELECT player_id FROM players)
),
clean_tagged AS (
    SELECT c.*, coalesce(list_filter([t.id FOR t IN c.tags], lambda x: x IS NOT NULL), []::INTEGER[]) AS ids
    FROM clean c
),
clean_flags AS (
    SELECT
        event_uid, seq, match_id, player_id, event_id,
        event_id = 8 AS is_pass,
        event_id = 8 AND list_contains(ids, 302) AS kp,
        event_id = 8 AND list_contains(ids, 302) AND list_contains(ids, 1801) AS akp,
        event_id = 8 AND NOT list_contains(ids, 302) AND (list_contains(ids, 1801) OR list_contains(ids, 1802)) AS np,
        event_id = 8 AND NOT list_contains(ids, 302) AND list_contains(ids, 1801) AS anp,
        event_id = 1 AS is_duel,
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
    FROM clean_tagged
),
counters AS (
    SELECT
        match_id, player_id,
        count_if(np)::BIGINT AS normal_passes,
        count_if(kp)::BIGINT AS key_passes,
        count_if(anp)::BIGINT AS acc_normal_passes,
        count_if(akp)::BIGINT AS acc_key_passes,
        count_if(dw)::BIGINT AS duels_won,
        count_if(dn)::BIGINT AS duels_neutral,
        count_if(dl)::BIGINT AS duels_lost,
        (count_if(dw) + count_if(dn) + count_if(dl))::BIGINT AS total_duels,
        count_if(fk)::BIGINT AS total_kicks,
        count_if(efk)::BIGINT AS effective_kicks,
        count_if(pen)::BIGINT AS penalties,
        count_if(peng)::BIGINT AS penalty_goals,
        count_if(sh)::BIGINT AS total_shots,
        count_if(shg)::BIGINT AS shot_goals,
        count_if(sot)::BIGINT AS shots_on_target,
        count_if(foul)::BIGINT AS fouls,
        count_if(og)::BIGINT AS own_goals,
        count_if(is_pass)::BIGINT AS pass_events,
        count_if(is_duel)::BIGINT AS duel_events
    FROM clean_flags
    GROUP BY match_id, player_id
),
ratios AS (
    SELECT
        c.*,
        CASE WHEN normal_passes + 2 * key_passes = 0 THEN 0.0
             ELSE (acc_normal_passes + 2 * acc_key_passes)::DOUBLE / (normal_passes + 2 * key_passes)::DOUBLE END AS pass_acc,
        CASE WHEN total_duels = 0 THEN 0.0
             ELSE (duels_won + 0.5::DOUBLE * duels_neutral) / total_duels::DOUBLE END AS duel_eff,
        CASE WHEN total_kicks = 0 THEN 0.0
             ELSE (effective_kicks + penalties)::DOUBLE / total_kicks::DOUBLE END AS fkick_eff,
        CASE WHEN total_kicks = 0 THEN 0.0
             ELSE (effective_kicks + penalty_goals)::DOUBLE / total_kicks::DOUBLE END AS fkick_eff_scored,
        CASE WHEN total_shots = 0 THEN 0.0
             ELSE (shot_goals + 0.5::DOUBLE * shots_on_target) / total_shots::DOUBLE END AS shots_eff
    FROM counters c
),
headers AS (
    SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY seq) = 1
),
entries AS (
    SELECT match_id, seq AS header_seq, unnest(map_values(teams_data)) AS entry FROM headers
),
entry_subs AS (
    SELECT match_id, entry.team_id AS team_id, s.pos, s.sub
    FROM entries, LATERAL (
        SELECT i - 1 AS pos, entry.formation.substitutions[i] AS sub
        FROM range(1, coalesce(len(entry.formation.substitutions), 0) + 1) r(i)
    ) s
),
entry_lineup AS (
    SELECT match_id, entry.team_id AS team_id, unnest(entry.formation.lineup).player_id AS player_id FROM entries
),
participants AS (
    SELECT p.match_id, p.team_id, p.player_id,
           EXISTS (SELECT 1 FROM entry_lineup l WHERE l.match_id = p.match_id AND l.team_id = p.team_id AND l.player_id = p.player_id) AS started,
           p.player_id IN (SELECT player_id FROM players) AS rostered
    FROM (
        SELECT match_id, team_id, player_id FROM entry_lineup
        UNION SELECT match_id, team_id, sub.player_in FROM entry_subs
        UNION SELECT match_id, team_id, sub.player_out FROM entry_subs
    ) p
    WHERE p.player_id IS NOT NULL
),
match_starts AS (
    SELECT match_id, min(seq) AS match_seq, max(seq) AS last_seq FROM match_events GROUP BY match_id
),
rated_parts AS (
    SELECT p.match_id, p.team_id, p.player_id, m.match_seq
    FROM participants p JOIN match_starts m USING (match_id)
    WHERE p.rostered
),
last_named AS (
    SELECT r.match_id, r.player_id,
           max(CASE WHEN s.sub.player_in = r.player_id OR s.sub.player_out = r.player_id THEN s.pos END) AS pos_any,
           max(CASE WHEN s.sub.player_in = r.player_id THEN s.pos END) AS pos_in,
           max(CASE WHEN s.sub.player_out = r.player_id THEN s.pos END) AS pos_out
    FROM rated_parts r LEFT JOIN entry_subs s ON s.match_id = r.match_id AND s.team_id = r.team_id
    GROUP BY r.match_id, r.player_id
),
playing_time AS (
    SELECT r.*,
           CASE WHEN l.pos_any IS NULL THEN 1.05::DOUBLE ELSE sa.sub.minute / 90.0::DOUBLE END AS weight,
           coalesce(si.sub.minute, 0) AS on_minute,
           coalesce(so.sub.minute, 90) AS off_minute
    FROM rated_parts r
    JOIN last_named l USING (match_id, player_id)
    LEFT JOIN entry_subs sa ON sa.match_id = r.match_id AND sa.team_id = r.team_id AND sa.pos = l.pos_any
    LEFT JOIN entry_subs si ON si.match_id = r.match_id AND si.team_id = r.team_id AND si.pos = l.pos_in
    LEFT JOIN entry_subs so ON so.match_id = r.match_id AND so.team_id = r.team_id AND so.pos = l.pos_out
),
scores AS (
    SELECT t.match_id, t.player_id, t.team_id, t.match_seq,
           coalesce(c.normal_passes, 0) AS normal_passes, coalesce(c.key_passes, 0) AS key_passes,
           coalesce(c.acc_normal_passes, 0) AS acc_normal_passes, coalesce(c.acc_key_passes, 0) AS acc_key_passes,
           coalesce(c.pass_acc, 0.0) AS pass_acc,
           coalesce(c.duels_won, 0) AS duels_won, coalesce(c.duels_neutral, 0) AS duels_neutral,
           coalesce(c.duels_lost, 0) AS duels_lost, coalesce(c.total_duels, 0) AS total_duels,
           coalesce(c.duel_eff, 0.0) AS duel_eff,
           coalesce(c.total_kicks, 0) AS total_kicks, coalesce(c.effective_kicks, 0) AS effective_kicks,
           coalesce(c.penalties, 0) AS penalties, coalesce(c.penalty_goals, 0) AS penalty_goals,
           coalesce(c.fkick_eff, 0.0) AS fkick_eff,
           coalesce(c.total_shots, 0) AS total_shots, coalesce(c.shot_goals, 0) AS shot_goals,
           coalesce(c.shots_on_target, 0) AS shots_on_target, coalesce(c.shots_eff, 0.0) AS shots_eff,
           coalesce(c.fouls, 0) AS fouls, coalesce(c.own_goals, 0) AS own_goals,
           t.weight,
           (coalesce(c.pass_acc, 0.0) + coalesce(c.duel_eff, 0.0) + coalesce(c.fkick_eff, 0.0)
             + coalesce(c.shots_on_target, 0)::DOUBLE) / 4.0::DOUBLE * t.weight AS contrib,
           (coalesce(c.pass_acc, 0.0) + coalesce(c.duel_eff, 0.0) + coalesce(c.fkick_eff, 0.0)
             + coalesce(c.shots_eff, 0.0)) / 4.0::DOUBLE * t.weight AS contrib_eff
    FROM playing_time t LEFT JOIN ratios c USING (match_id, player_id)
),
perf AS (
    SELECT s.*, s.contrib - (0.005::DOUBLE * s.fouls + 0.05::DOUBLE * s.own_goals) AS perf FROM scores s
),
rating_lists AS (
    SELECT p.*,
           coalesce(pl.rating, 0.5::DOUBLE) AS start_rating,
           row_number() OVER w AS match_no,
           list(p.perf) OVER w AS perfs
    FROM perf p JOIN players pl USING (player_id)
    WINDOW w AS (PARTITION BY p.player_id ORDER BY p.match_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ratings AS (
    SELECT r.* EXCLUDE (perfs, start_rating),
           list_reduce(r.perfs[1:len(r.perfs) - 1], lambda a, x: (a + x) / 2.0::DOUBLE, r.start_rating) AS rating_before,
           list_reduce(r.perfs, lambda a, x: (a + x) / 2.0::DOUBLE, r.start_rating) AS rating
    FROM rating_lists r
),
changes AS (
    SELECT match_id, team_id, player_id, rating - rating_before AS change FROM ratings
),
pair_rows AS (
    SELECT a.match_id, a.player_id AS p1, b.player_id AS p2,
           CASE WHEN a.team_id = b.team_id THEN 'teammate' ELSE 'opponent' END AS relation,
           a.team_id AS p1_team_id, b.team_id AS p2_team_id,
           a.change AS d1, b.change AS d2, abs((a.change + b.change) / 2.0::DOUBLE) AS magnitude
    FROM changes a JOIN changes b ON a.match_id = b.match_id AND a.player_id <> b.player_id
),
pair_steps AS (
    SELECT *, CASE WHEN relation = 'teammate' THEN sign(d1) * sign(d2) * magnitude
                   ELSE -sign(d1) * sign(d2) * magnitude END AS step
    FROM pair_rows
),
chemistry AS (
    SELECT p1, p2, 0.5::DOUBLE + sum(step) AS chemistry, count(*)::BIGINT AS shared_matches,
           count_if(relation = 'teammate')::BIGINT AS teammate_matches
    FROM pair_steps GROUP BY p1, p2
),
career AS (
    SELECT player_id,
           sum(fouls) AS d_fouls, sum(shot_goals + penalty_goals) AS d_goals, sum(own_goals) AS d_owngoals,
           sum(shots_on_target) AS d_sot, sum(acc_normal_passes) AS d_anp, sum(acc_key_passes) AS d_akp,
           sum(normal_passes) AS d_np, sum(key_passes) AS d_kp,
           sum(duels_won) AS d_won, sum(duels_neutral) AS d_neutral, sum(total_duels) AS d_duels
    FROM counters GROUP BY player_id
),
latest_rating AS (
    SELECT player_id, arg_max(rating, match_seq) AS rating, count(*)::BIGINT AS matches FROM ratings GROUP BY player_id
),
profiles AS (
    SELECT
        p.player_id, p.name, p.birth_area, p.birth_date, p.foot, p.role,
        coalesce(p.height, 0) AS height, p.passport_area, coalesce(p.weight, 0) AS weight,
        (coalesce(p.fouls, 0) + coalesce(c.d_fouls, 0))::BIGINT AS fouls,
        (coalesce(p.goals, 0) + coalesce(c.d_goals, 0))::BIGINT AS goals,
        (coalesce(p.owngoals, 0) + coalesce(c.d_owngoals, 0))::BIGINT AS owngoals,
        CASE WHEN (coalesce(p.num_normal_pass, 0) + coalesce(c.d_np, 0)) + 2 * (coalesce(p.num_key_pass, 0) + coalesce(c.d_kp, 0)) = 0
             THEN coalesce(p.pass_acc, 0.0)
             ELSE ((coalesce(p.num_acc_normal_pass, 0) + coalesce(c.d_anp, 0)) + 2 * (coalesce(p.num_acc_key_pass, 0) + coalesce(c.d_akp, 0)))::DOUBLE
                  / ((coalesce(p.num_normal_pass, 0) + coalesce(c.d_np, 0)) + 2 * (coalesce(p.num_key_pass, 0) + coalesce(c.d_kp, 0)))::DOUBLE
        END AS pass_acc,
        (coalesce(p.num_acc_normal_pass, 0) + coalesce(c.d_anp, 0))::BIGINT AS num_acc_normal_pass,
        (coalesce(p.num_acc_key_pass, 0) + coalesce(c.d_akp, 0))::BIGINT AS num_acc_key_pass,
        (coalesce(p.num_normal_pass, 0) + coalesce(c.d_np, 0))::BIGINT AS num_normal_pass,
        (coalesce(p.num_key_pass, 0) + coalesce(c.d_kp, 0))::BIGINT AS num_key_pass,
        CASE WHEN coalesce(c.d_duels, 0) = 0 THEN coalesce(p.duel_eff, 0.0)
             ELSE (c.d_won + 0.5::DOUBLE * c.d_neutral) / c.d_duels::DOUBLE END AS duel_eff,
        (coalesce(p.shots_on_target, 0) + coalesce(c.d_sot, 0))::BIGINT AS shots_on_target,
        coalesce(lr.rating, p.rating, 0.5::DOUBLE) AS rating
    FROM players p LEFT JOIN career c USING (player_id) LEFT JOIN latest_rating lr USING (player_id)
)
