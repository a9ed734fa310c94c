-- shot_counts: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, total_shots, shot_goals, shots_on_target FROM counters WHERE total_shots > 0
