-- contribution_with_shot_efficiency: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, shots_eff, weight, contrib_eff AS contrib FROM scores
