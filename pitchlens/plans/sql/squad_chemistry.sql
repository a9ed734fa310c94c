-- squad_chemistry: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT a.team_id, a.player_id AS p1, b.player_id AS p2, coalesce(c.chemistry, 0.5::DOUBLE) AS chemistry,
       coalesce(c.shared_matches, 0)::BIGINT AS shared_matches
FROM (SELECT DISTINCT team_id, player_id FROM ratings) a
JOIN (SELECT DISTINCT team_id, player_id FROM ratings) b ON a.team_id = b.team_id AND a.player_id <> b.player_id
LEFT JOIN chemistry c ON c.p1 = a.player_id AND c.p2 = b.player_id
