-- feed_parse: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT seq, 'event' AS kind, match_id, event_uid, event_id, sub_event_id, player_id, team_id, ids AS tag_ids FROM fevents
UNION ALL
SELECT seq, 'header', match_id, NULL::BIGINT, NULL::INTEGER, NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, NULL::INTEGER[] FROM hdr_lines
