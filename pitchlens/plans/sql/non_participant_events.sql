-- non_participant_events: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT c.match_id, c.player_id, count(*)::BIGINT AS n_events FROM clean c
WHERE c.match_id IN (SELECT match_id FROM headers)
  AND NOT EXISTS (SELECT 1 FROM participants p WHERE p.match_id = c.match_id AND p.player_id = c.player_id)
GROUP BY c.match_id, c.player_id
