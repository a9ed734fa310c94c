-- repeated_event_deliveries: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT event_uid, min(match_id) AS match_id, count(*)::BIGINT AS copies FROM match_events
GROUP BY event_uid HAVING count(*) >= 2
