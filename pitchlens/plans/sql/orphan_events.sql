-- orphan_events: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, count(*)::BIGINT AS n_events, count(DISTINCT CASE WHEN player_id <> 0 THEN player_id END)::BIGINT AS n_players,
       min(seq) AS first_seq
FROM ev WHERE match_id NOT IN (SELECT match_id FROM matches) GROUP BY match_id
