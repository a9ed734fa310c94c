-- archive_live_round: reference SQL (DuckDB) over feed_lines and match_events.
WITH {common}
SELECT f.event_uid, f.seq + coalesce((SELECT max(seq) FROM match_events), 0) AS seq, f.match_id, f.team_id, f.player_id, f.event_id, f.sub_event_id,
       json_extract_string(r.j, '$.eventName') AS event_name, json_extract_string(r.j, '$.subEventName') AS sub_event_name,
       json_extract_string(r.j, '$.matchPeriod') AS match_period, json_extract_string(r.j, '$.eventSec')::DOUBLE AS event_sec,
       NULL::STRUCT(y INTEGER, x INTEGER)[] AS positions,
       json_transform(r.j, '{"tags": [{"id": "INTEGER"}]}').tags AS tags
FROM first_del f JOIN raw r USING (seq)
WHERE f.event_uid IS NOT NULL AND f.event_uid NOT IN (SELECT event_uid FROM match_events)
