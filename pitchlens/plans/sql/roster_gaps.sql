-- roster_gaps: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT p.match_id, p.team_id, p.player_id,
       (SELECT count(DISTINCT e.event_uid) FROM match_events e WHERE e.match_id = p.match_id AND e.player_id = p.player_id)::BIGINT AS n_events
FROM participants p WHERE NOT p.rostered
