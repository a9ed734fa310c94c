-- live_rating_rebuild: reference SQL (DuckDB) over feed_lines and players.
-- With headers moved behind all events but kept in order, no event is late.
WITH live AS (
    SELECT match_id, player_id, rating AS live_rating FROM ({stream_match_ratings})
),
late AS (
    SELECT match_id, player_id, count(*)::BIGINT AS late_events FROM ({late_events}) GROUP BY ALL
),
feed_lines AS (
    SELECT seq + CASE WHEN value LIKE '%"wyId"%' AND value NOT LIKE '%"eventId": %' THEN (SELECT max(seq) FROM feed_lines) ELSE 0 END AS seq, value
    FROM feed_lines
),
corrected AS (
    SELECT * FROM ({stream_match_ratings})
)
SELECT c.match_id, c.player_id, c.team_id, coalesce(l.late_events, 0) AS late_events, c.perf, c.rating_before, c.rating, v.live_rating
FROM corrected c LEFT JOIN late l USING (match_id, player_id) LEFT JOIN live v USING (match_id, player_id)
