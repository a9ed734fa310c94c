-- archive_replay: reference SQL (DuckDB) over the archive tables.
-- The feed's order is that of the events; a match's header stands before its first event and
-- closes the match before it, so an event after a later header is late and counts nowhere.
WITH feed AS (
    SELECT * FROM ({feed_from_archives})
),
header_lines AS (
    SELECT match_id, feed_pos AS header_pos, lead(feed_pos) OVER (ORDER BY feed_pos) AS closed_by_pos
    FROM feed WHERE kind = 'header'
),
late AS (
    SELECT f.event_uid FROM feed f JOIN header_lines h USING (match_id) WHERE f.kind = 'event' AND f.feed_pos > h.closed_by_pos
),
match_events AS (
    SELECT * FROM match_events WHERE event_uid NOT IN (SELECT event_uid FROM late)
),
{common}
SELECT match_id, player_id, team_id, header_pos, closed_by_pos, perf, rating_before, rating
FROM ratings JOIN header_lines USING (match_id)
