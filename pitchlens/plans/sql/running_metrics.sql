-- running_metrics: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT event_uid, seq, match_id, player_id, pass_acc, duel_eff, fkick_eff, shots_eff FROM (
SELECT event_uid, seq, match_id, player_id,
    CASE WHEN sum(np::INT) OVER w + 2 * sum(kp::INT) OVER w = 0 THEN 0.0
         ELSE (sum(anp::INT) OVER w + 2 * sum(akp::INT) OVER w)::DOUBLE / (sum(np::INT) OVER w + 2 * sum(kp::INT) OVER w)::DOUBLE END AS pass_acc,
    CASE WHEN sum(dw::INT) OVER w + sum(dn::INT) OVER w + sum(dl::INT) OVER w = 0 THEN 0.0
         ELSE (sum(dw::INT) OVER w + 0.5::DOUBLE * sum(dn::INT) OVER w) / (sum(dw::INT) OVER w + sum(dn::INT) OVER w + sum(dl::INT) OVER w)::DOUBLE END AS duel_eff,
    CASE WHEN sum(fk::INT) OVER w = 0 THEN 0.0
         ELSE (sum(efk::INT) OVER w + sum(pen::INT) OVER w)::DOUBLE / (sum(fk::INT) OVER w)::DOUBLE END AS fkick_eff,
    CASE WHEN sum(sh::INT) OVER w = 0 THEN 0.0
         ELSE (sum(shg::INT) OVER w + 0.5::DOUBLE * sum(sot::INT) OVER w) / (sum(sh::INT) OVER w)::DOUBLE END AS shots_eff,
    event_id
FROM clean_flags
WINDOW w AS (PARTITION BY match_id, player_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE event_id IN (8, 1, 3, 10)
