-- archive_events_load: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT * FROM match_events
