-- career_running_pass_accuracy: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT event_uid, seq, player_id,
    CASE WHEN n + 2 * k = 0 THEN 0.0 ELSE (an + 2 * ak)::DOUBLE / (n + 2 * k)::DOUBLE END AS pass_acc
FROM (
    SELECT f.event_uid, f.seq, f.player_id,
           coalesce(p.num_acc_normal_pass, 0) + sum(f.anp::INT) OVER w AS an,
           coalesce(p.num_acc_key_pass, 0) + sum(f.akp::INT) OVER w AS ak,
           coalesce(p.num_normal_pass, 0) + sum(f.np::INT) OVER w AS n,
           coalesce(p.num_key_pass, 0) + sum(f.kp::INT) OVER w AS k
    FROM clean_flags f JOIN players p USING (player_id)
    WHERE f.event_id = 8
    WINDOW w AS (PARTITION BY f.player_id ORDER BY f.seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
