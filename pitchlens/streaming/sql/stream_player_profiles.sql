-- stream_player_profiles: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT
    p.player_id, p.name, p.birth_area, p.birth_date, p.foot, p.role,
    coalesce(p.height, 0) AS height, p.passport_area, coalesce(p.weight, 0) AS weight,
    (coalesce(p.fouls, 0) + coalesce(c.d_fouls, 0))::BIGINT AS fouls,
    (coalesce(p.goals, 0) + coalesce(c.d_goals, 0))::BIGINT AS goals,
    (coalesce(p.owngoals, 0) + coalesce(c.d_owngoals, 0))::BIGINT AS owngoals,
    CASE WHEN (coalesce(p.num_normal_pass, 0) + coalesce(c.d_np, 0)) + 2 * (coalesce(p.num_key_pass, 0) + coalesce(c.d_kp, 0)) = 0
         THEN coalesce(p.pass_acc, 0.0)
         ELSE ((coalesce(p.num_acc_normal_pass, 0) + coalesce(c.d_anp, 0)) + 2 * (coalesce(p.num_acc_key_pass, 0) + coalesce(c.d_akp, 0)))::DOUBLE
              / ((coalesce(p.num_normal_pass, 0) + coalesce(c.d_np, 0)) + 2 * (coalesce(p.num_key_pass, 0) + coalesce(c.d_kp, 0)))::DOUBLE
    END AS pass_acc,
    (coalesce(p.num_acc_normal_pass, 0) + coalesce(c.d_anp, 0))::BIGINT AS num_acc_normal_pass,
    (coalesce(p.num_acc_key_pass, 0) + coalesce(c.d_akp, 0))::BIGINT AS num_acc_key_pass,
    (coalesce(p.num_normal_pass, 0) + coalesce(c.d_np, 0))::BIGINT AS num_normal_pass,
    (coalesce(p.num_key_pass, 0) + coalesce(c.d_kp, 0))::BIGINT AS num_key_pass,
    CASE WHEN coalesce(c.d_duels, 0) = 0 THEN coalesce(p.duel_eff, 0.0)
         ELSE (c.d_won + 0.5::DOUBLE * c.d_neutral) / c.d_duels::DOUBLE END AS duel_eff,
    (coalesce(p.shots_on_target, 0) + coalesce(c.d_sot, 0))::BIGINT AS shots_on_target,
    coalesce(r.rating, p.rating, 0.5::DOUBLE) AS rating
FROM players p
LEFT JOIN (
    SELECT player_id, sum(fouls) AS d_fouls, sum(shot_goals + penalty_goals) AS d_goals, sum(own_goals) AS d_owngoals,
           sum(shots_on_target) AS d_sot, sum(acc_normal_passes) AS d_anp, sum(acc_key_passes) AS d_akp,
           sum(normal_passes) AS d_np, sum(key_passes) AS d_kp, sum(duels_won) AS d_won, sum(duels_neutral) AS d_neutral,
           sum(total_duels) AS d_duels
    FROM ccounters GROUP BY player_id
) c USING (player_id)
LEFT JOIN (SELECT player_id, arg_max(rating, header_seq) AS rating FROM sratings GROUP BY player_id) r USING (player_id)
