-- season_table: reference SQL (DuckDB) over the archive tables.
WITH {common},
team_goals AS (
    SELECT e.match_id, e.team_id,
           count_if(
               (e.event_id = 10 AND list_contains(t.ids, 1801) AND list_contains(t.ids, 101))
               OR (e.event_id = 3 AND list_contains(t.ids, 101))
           )::BIGINT AS goals,
           count_if(e.event_id = 102 OR list_contains(t.ids, 102))::BIGINT AS own_goals
    FROM ev e, LATERAL (SELECT coalesce(list_filter([x.id FOR x IN e.tags], lambda v: v IS NOT NULL), []::INTEGER[]) AS ids) t
    WHERE e.team_id IS NOT NULL
    GROUP BY e.match_id, e.team_id
),
per_team AS (
    SELECT x.match_id, x.entry.team_id AS team_id, coalesce(g.goals, 0) AS goals, coalesce(g.own_goals, 0) AS own_goals
    FROM entries x LEFT JOIN team_goals g ON g.match_id = x.match_id AND g.team_id = x.entry.team_id
    WHERE x.match_id IN (SELECT match_id FROM match_events)
),
results AS (
    SELECT a.team_id, a.goals + b.own_goals AS gf, b.goals + a.own_goals AS ga
    FROM per_team a JOIN per_team b ON a.match_id = b.match_id AND a.team_id <> b.team_id
)
SELECT r.team_id, t.name, count(*)::BIGINT AS played,
       count_if(gf > ga)::BIGINT AS won, count_if(gf = ga)::BIGINT AS drawn, count_if(gf < ga)::BIGINT AS lost,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against, (sum(gf) - sum(ga))::BIGINT AS goal_diff,
       (3 * count_if(gf > ga) + count_if(gf = ga))::BIGINT AS points
FROM results r LEFT JOIN teams t USING (team_id)
GROUP BY r.team_id, t.name
