-- player_rating: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, match_seq, match_no::INTEGER AS match_no, perf, rating_before, rating FROM ratings
