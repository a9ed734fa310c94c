-- match_scores: reference SQL (DuckDB) over the archive tables.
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
sides AS (
    SELECT x.match_id, x.entry.team_id AS team_id,
           row_number() OVER (PARTITION BY x.match_id ORDER BY CASE WHEN x.entry.side = 'home' THEN 0 ELSE 1 END, x.entry.team_id) AS pos,
           coalesce(g.goals, 0) AS goals, coalesce(g.own_goals, 0) AS own_goals
    FROM entries x LEFT JOIN team_goals g ON g.match_id = x.match_id AND g.team_id = x.entry.team_id
    WHERE x.match_id IN (SELECT match_id FROM match_events)
)
SELECT h.match_id, h.team_id AS home_team_id, a.team_id AS away_team_id,
       (h.goals + a.own_goals)::BIGINT AS home_goals, (a.goals + h.own_goals)::BIGINT AS away_goals
FROM sides h JOIN sides a ON a.match_id = h.match_id AND h.pos = 1 AND a.pos = 2
