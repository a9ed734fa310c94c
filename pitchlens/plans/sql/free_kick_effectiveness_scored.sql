-- free_kick_effectiveness_scored: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, fkick_eff_scored AS fkick_eff FROM ratios
