-- duel_effectiveness: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, duel_eff FROM ratios
