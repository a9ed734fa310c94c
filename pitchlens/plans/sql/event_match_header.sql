-- event_match_header: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT e.event_uid, e.match_id, h.seq AS header_seq, h.date_utc, h.gameweek, h.status,
       CASE WHEN h.match_id IS NULL THEN NULL ELSE list_sort([v.team_id FOR v IN map_values(h.teams_data)]) END AS team_ids
FROM ev e LEFT JOIN headers h USING (match_id)
