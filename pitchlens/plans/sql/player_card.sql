-- player_card: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT r.player_id, pl.name, pr.rating, count(*)::BIGINT AS matches,
       arg_max(r.match_id, r.match_seq) AS last_match_id, arg_max(r.pass_acc, r.match_seq) AS last_pass_acc,
       arg_max(r.duel_eff, r.match_seq) AS last_duel_eff, arg_max(r.perf, r.match_seq) AS last_perf,
       arg_max(r.weight, r.match_seq) AS last_weight
FROM ratings r JOIN profiles pr USING (player_id) JOIN players pl USING (player_id)
GROUP BY r.player_id, pl.name, pr.rating
