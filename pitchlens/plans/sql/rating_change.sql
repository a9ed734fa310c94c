-- rating_change: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, rating_before, rating, rating - rating_before AS change FROM ratings
