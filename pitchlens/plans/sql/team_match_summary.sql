-- team_match_summary: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT e.match_id, e.entry.team_id AS team_id, count(r.player_id)::BIGINT AS players, avg(r.perf) AS mean_perf,
       coalesce(sum(r.shot_goals + r.penalty_goals), 0)::BIGINT AS goals, coalesce(sum(r.fouls), 0)::BIGINT AS fouls,
       coalesce(sum(r.own_goals), 0)::BIGINT AS own_goals
FROM entries e LEFT JOIN ratings r ON r.match_id = e.match_id AND r.team_id = e.entry.team_id
WHERE e.match_id IN (SELECT match_id FROM match_events)
GROUP BY e.match_id, e.entry.team_id
