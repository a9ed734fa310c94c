-- teammate_and_opponent_pairs: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT p1, p2, teammate_matches, (shared_matches - teammate_matches)::BIGINT AS opponent_matches, chemistry
FROM chemistry WHERE p1 < p2 AND teammate_matches > 0 AND shared_matches > teammate_matches
