-- unsubstituted_players: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT p.match_id, p.team_id, p.player_id, p.rostered FROM participants p
WHERE NOT EXISTS (SELECT 1 FROM entry_subs s WHERE s.match_id = p.match_id
                  AND (s.sub.player_in = p.player_id OR s.sub.player_out = p.player_id))
