-- stream_pair_chemistry: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT p1, p2, chemistry, shared_matches, teammate_matches FROM schem
