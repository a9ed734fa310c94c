-- opponent_pairs: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, p1, p2, p1_team_id, p2_team_id FROM pair_rows WHERE relation = 'opponent'
