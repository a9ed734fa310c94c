-- event_type_mix: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, event_id, count(*)::BIGINT AS n_events, count_if(player_id = 0)::BIGINT AS unattributed,
       count(DISTINCT CASE WHEN player_id <> 0 THEN player_id END)::BIGINT AS n_players
FROM ev GROUP BY match_id, event_id
