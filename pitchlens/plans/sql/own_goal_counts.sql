-- own_goal_counts: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, own_goals FROM counters WHERE own_goals > 0
