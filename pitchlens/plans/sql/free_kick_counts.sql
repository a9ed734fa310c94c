-- free_kick_counts: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, total_kicks, effective_kicks, penalties, penalty_goals FROM counters WHERE total_kicks > 0
