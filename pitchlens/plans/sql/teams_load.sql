-- teams_load: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT team_id, name FROM teams
