-- headers_without_events: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, seq AS header_seq, status, date_utc FROM headers
WHERE match_id NOT IN (SELECT match_id FROM match_events)
