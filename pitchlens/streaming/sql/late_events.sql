-- late_events: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT f.seq, f.event_uid, f.match_id, f.player_id, c.closed_by_seq
FROM first_del f JOIN closes c USING (match_id) WHERE c.closed_by_seq IS NOT NULL AND f.seq > c.closed_by_seq
