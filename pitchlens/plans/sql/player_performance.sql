-- player_performance: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, contrib, fouls, own_goals, perf FROM perf
