-- playing_time_weight: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, team_id, weight FROM playing_time
