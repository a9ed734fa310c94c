-- duplicate_headers: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT m.match_id, count(*)::BIGINT AS n_headers, min(m.seq) AS kept_seq,
       list_sort(list(m.seq) FILTER (WHERE m.seq <> h.seq)) AS dropped_seqs,
       bool_or(m.seq <> h.seq AND m.teams_data IS DISTINCT FROM h.teams_data) AS lineup_differs
FROM matches m JOIN headers h USING (match_id)
GROUP BY m.match_id HAVING count(*) >= 2
