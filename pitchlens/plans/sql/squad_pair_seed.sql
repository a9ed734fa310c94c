-- squad_pair_seed: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT a.team_id, a.player_id AS p1, b.player_id AS p2, 0.5::DOUBLE AS chemistry
FROM (SELECT DISTINCT team_id, player_id FROM ratings) a
JOIN (SELECT DISTINCT team_id, player_id FROM ratings) b ON a.team_id = b.team_id AND a.player_id <> b.player_id
