-- event_classify: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT event_uid, match_id, player_id,
       CASE event_id WHEN 8 THEN 'pass' WHEN 1 THEN 'duel' WHEN 3 THEN 'free_kick' WHEN 10 THEN 'shot'
                     WHEN 2 THEN 'foul' WHEN 102 THEN 'own_goal' ELSE 'other' END AS kind
FROM ev
