-- stream_metric_updates: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT seq, player_id, match_id,
       CASE event_id WHEN 8 THEN 'pass_acc' WHEN 1 THEN 'duel_eff' ELSE 'fkick_eff' END AS metric,
       CASE event_id
         WHEN 8 THEN CASE WHEN n + 2 * k = 0 THEN 0.0 ELSE (an + 2 * ak)::DOUBLE / (n + 2 * k)::DOUBLE END
         WHEN 1 THEN CASE WHEN w + ne + l = 0 THEN 0.0 ELSE (w + 0.5::DOUBLE * ne) / (w + ne + l)::DOUBLE END
         ELSE CASE WHEN fk = 0 THEN 0.0 ELSE (efk + pen)::DOUBLE / fk::DOUBLE END
       END AS value
FROM (
    SELECT f.seq, f.player_id, f.match_id, f.event_id,
           coalesce(p.num_acc_normal_pass, 0) + sum(f.anp::INT) OVER w AS an,
           coalesce(p.num_acc_key_pass, 0) + sum(f.akp::INT) OVER w AS ak,
           coalesce(p.num_normal_pass, 0) + sum(f.np::INT) OVER w AS n,
           coalesce(p.num_key_pass, 0) + sum(f.kp::INT) OVER w AS k,
           sum(f.dw::INT) OVER w AS w, sum(f.dn::INT) OVER w AS ne, sum(f.dl::INT) OVER w AS l,
           sum(f.fk::INT) OVER w AS fk, sum(f.efk::INT) OVER w AS efk, sum(f.pen::INT) OVER w AS pen
    FROM cflags f JOIN players p USING (player_id)
    WINDOW w AS (PARTITION BY f.player_id ORDER BY f.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE event_id IN (8, 1, 3)
