-- batch_match_ratings: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, team_id, match_seq, normal_passes, key_passes, acc_normal_passes, acc_key_passes,
       pass_acc, duels_won, duels_neutral, duels_lost, total_duels, duel_eff, total_kicks, effective_kicks, penalties,
       penalty_goals, fkick_eff, total_shots, shot_goals, shots_on_target, shots_eff, fouls, own_goals, weight, contrib,
       perf, rating_before, rating
FROM ratings
