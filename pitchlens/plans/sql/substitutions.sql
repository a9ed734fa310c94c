-- substitutions: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, team_id, pos::INTEGER AS pos, sub.player_in AS player_in, sub.player_out AS player_out, sub.minute AS minute
FROM entry_subs
