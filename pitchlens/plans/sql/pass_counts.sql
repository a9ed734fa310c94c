-- pass_counts: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, normal_passes, key_passes, acc_normal_passes, acc_key_passes FROM counters WHERE pass_events > 0
