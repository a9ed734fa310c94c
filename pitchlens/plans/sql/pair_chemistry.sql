-- pair_chemistry: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT p1, p2, chemistry, shared_matches, teammate_matches FROM chemistry
