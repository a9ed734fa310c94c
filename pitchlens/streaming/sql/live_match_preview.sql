-- live_match_preview: reference SQL (DuckDB) over feed_lines and players.
-- A match's header closes the match before it, so what is known then are the events on
-- earlier lines and the ratings of all matches closed up to this line.
WITH {common},
header_entries AS (
    SELECT h.match_id, h.seq, e.value AS entry,
           json_transform(e.value, '{"teamId": "BIGINT", "formation": {"lineup": [{"playerId": "BIGINT"}], "bench": [{"playerId": "BIGINT"}]}}') AS t
    FROM first_hdr h, json_each(h.j, '$.teamsData') e
),
players_named AS (
    SELECT match_id, seq, team_id, player_id, bool_or(started) AS started
    FROM (
        SELECT match_id, seq, t.teamId AS team_id, unnest(t.formation.lineup).playerId AS player_id, true AS started FROM header_entries
        UNION ALL
        SELECT match_id, seq, t.teamId, unnest(t.formation.bench).playerId, false FROM header_entries
    )
    WHERE player_id IN (SELECT player_id FROM players)
    GROUP BY ALL
),
counts AS (
    SELECT n.match_id, n.team_id, n.player_id,
           count(*) FILTER (WHERE f.np) AS np, count(*) FILTER (WHERE f.kp) AS kp, count(*) FILTER (WHERE f.anp) AS anp, count(*) FILTER (WHERE f.akp) AS akp,
           count(*) FILTER (WHERE f.dw) AS dw, count(*) FILTER (WHERE f.dn) AS dn, count(*) FILTER (WHERE f.dw OR f.dn OR f.dl) AS duels
    FROM players_named n LEFT JOIN cflags f ON f.player_id = n.player_id AND f.seq < n.seq
    GROUP BY ALL
),
totals AS (
    SELECT c.match_id, c.team_id, c.player_id, c.dw, c.dn, c.duels, p.pass_acc, p.duel_eff,
           coalesce(p.num_acc_normal_pass, 0) + c.anp + 2 * (coalesce(p.num_acc_key_pass, 0) + c.akp) AS accurate,
           coalesce(p.num_normal_pass, 0) + c.np + 2 * (coalesce(p.num_key_pass, 0) + c.kp) AS passes
    FROM counts c JOIN players p USING (player_id)
),
rated_before AS (
    SELECT n.match_id, n.team_id, n.player_id, arg_max(r.rating, r.header_seq) AS rating
    FROM players_named n JOIN sratings r USING (player_id) JOIN closes c ON c.match_id = r.match_id
    WHERE c.closed_by_seq <= n.seq
    GROUP BY ALL
),
steps AS (
    SELECT s.p1, s.p2, c.closed_by_seq,
           CASE WHEN s.relation = 'teammate' THEN 1 ELSE -1 END * sign(s.d1) * sign(s.d2) * s.magnitude AS step
    FROM spairs s JOIN closes c USING (match_id)
),
pair_chemistry AS (
    SELECT a.match_id, a.team_id, a.player_id, b.team_id = a.team_id AS mates,
           0.5::DOUBLE + coalesce(sum(s.step), 0) AS chemistry
    FROM players_named a
    JOIN players_named b ON b.match_id = a.match_id AND b.started AND b.player_id <> a.player_id
    LEFT JOIN steps s ON s.p1 = a.player_id AND s.p2 = b.player_id AND s.closed_by_seq <= a.seq
    GROUP BY a.match_id, a.team_id, a.player_id, b.team_id, b.player_id
),
chemistry AS (
    SELECT match_id, team_id, player_id,
           avg(chemistry) FILTER (WHERE mates) AS mate_chemistry, avg(chemistry) FILTER (WHERE NOT mates) AS rival_chemistry
    FROM pair_chemistry GROUP BY ALL
)
SELECT n.match_id, n.team_id, n.player_id, n.started,
       coalesce(r.rating, p.rating, 0.5::DOUBLE) AS rating,
       CASE WHEN t.passes = 0 THEN coalesce(t.pass_acc, 0.0) ELSE t.accurate::DOUBLE / t.passes END AS pass_acc,
       CASE WHEN t.duels = 0 THEN coalesce(t.duel_eff, 0.0) ELSE (t.dw + 0.5::DOUBLE * t.dn) / t.duels::DOUBLE END AS duel_eff,
       c.mate_chemistry, c.rival_chemistry
FROM players_named n
JOIN players p USING (player_id)
JOIN totals t USING (match_id, team_id, player_id)
LEFT JOIN rated_before r USING (match_id, team_id, player_id)
LEFT JOIN chemistry c USING (match_id, team_id, player_id)
