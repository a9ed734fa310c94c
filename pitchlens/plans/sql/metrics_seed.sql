-- metrics_seed: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT player_id, 0::BIGINT AS passes, 0::BIGINT AS duels, 0::BIGINT AS kicks, 0::BIGINT AS shots,
       0::BIGINT AS fouls, 0::BIGINT AS own_goals, 0.0::DOUBLE AS pass_acc, 0.0::DOUBLE AS duel_eff,
       0.0::DOUBLE AS fkick_eff, 0.0::DOUBLE AS shots_eff, coalesce(rating, 0.5::DOUBLE) AS rating
FROM players
