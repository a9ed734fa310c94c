-- pass_network: reference SQL (DuckDB) over match_events.
WITH {common},
in_time AS (
    SELECT *, lead(team_id) OVER w AS next_team, lead(player_id) OVER w AS receiver_id,
           list_filter([t.id FOR t IN tags], lambda x: x IS NOT NULL) AS ids
    FROM ev
    WINDOW w AS (PARTITION BY match_id, match_period ORDER BY event_sec, event_uid)
)
SELECT team_id, player_id AS passer_id, receiver_id, count(*)::BIGINT AS passes,
       (count(*) FILTER (WHERE list_contains(ids, 302)))::BIGINT AS key_passes, count(DISTINCT match_id)::BIGINT AS matches
FROM in_time
WHERE event_id = 8 AND list_contains(ids, 1801) AND next_team = team_id AND receiver_id <> player_id AND player_id <> 0 AND receiver_id <> 0
GROUP BY team_id, player_id, receiver_id
