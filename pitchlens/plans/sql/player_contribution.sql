-- player_contribution: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, pass_acc, duel_eff, fkick_eff, shots_on_target, weight, contrib FROM scores
