-- duel_counts: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, duels_won, duels_neutral, duels_lost, total_duels FROM counters WHERE duel_events > 0
