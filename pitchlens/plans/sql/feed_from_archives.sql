-- feed_from_archives: reference SQL (DuckDB) over the archive tables.
WITH {common},
feed_rows AS (
    SELECT seq * 2 + 1 AS k, 'event' AS kind, match_id, event_uid, NULL::BIGINT AS header_seq FROM ev
    UNION ALL
    SELECT s.first_seq * 2, 'header', h.match_id, NULL::BIGINT, h.seq
    FROM headers h JOIN (SELECT match_id, min(seq) AS first_seq FROM ev GROUP BY match_id) s USING (match_id)
)
SELECT row_number() OVER (ORDER BY k)::BIGINT AS feed_pos, kind, match_id, event_uid, header_seq FROM feed_rows
