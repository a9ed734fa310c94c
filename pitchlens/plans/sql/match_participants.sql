-- match_participants: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, team_id, player_id, started, rostered FROM participants
