-- roster_load: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT player_id, name, birth_area, birth_date, foot, role, coalesce(height, 0) AS height, passport_area,
       coalesce(weight, 0) AS weight, coalesce(fouls, 0) AS fouls, coalesce(goals, 0) AS goals, coalesce(owngoals, 0) AS owngoals,
       coalesce(pass_acc, 0.0) AS pass_acc, coalesce(num_acc_normal_pass, 0) AS num_acc_normal_pass,
       coalesce(num_acc_key_pass, 0) AS num_acc_key_pass, coalesce(num_normal_pass, 0) AS num_normal_pass,
       coalesce(num_key_pass, 0) AS num_key_pass, coalesce(duel_eff, 0.0) AS duel_eff,
       coalesce(shots_on_target, 0) AS shots_on_target, coalesce(rating, 0.5::DOUBLE) AS rating
FROM players
