-- pair_rating_changes: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, p1, p2, relation, d1, d2, magnitude FROM pair_rows
