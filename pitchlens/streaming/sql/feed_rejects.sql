-- feed_rejects: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT seq, value FROM routed WHERE kind IS NULL
