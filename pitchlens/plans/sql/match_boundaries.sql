-- match_boundaries: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT m.match_id, m.match_seq, m.last_seq,
       (SELECT count(DISTINCT e.event_uid) FROM match_events e WHERE e.match_id = m.match_id)::BIGINT AS n_events,
       m.match_id IN (SELECT match_id FROM matches) AS has_header,
       (SELECT count(DISTINCT e.event_uid) FROM match_events e WHERE e.match_id = m.match_id
          AND EXISTS (SELECT 1 FROM match_starts o WHERE o.match_seq > m.match_seq AND e.seq > o.match_seq))::BIGINT AS late_events
FROM match_starts m
