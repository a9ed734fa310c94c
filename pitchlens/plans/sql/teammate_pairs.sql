-- teammate_pairs: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, p1_team_id AS team_id, p1, p2 FROM pair_rows WHERE relation = 'teammate'
