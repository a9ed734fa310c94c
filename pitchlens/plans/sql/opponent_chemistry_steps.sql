-- opponent_chemistry_steps: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, p1, p2, step FROM pair_steps WHERE relation = 'opponent'
