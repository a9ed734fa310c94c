-- foul_counts: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, fouls FROM counters WHERE fouls > 0
