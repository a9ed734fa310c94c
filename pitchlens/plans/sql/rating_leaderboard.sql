-- rating_leaderboard: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT role, rank::INTEGER AS rank, player_id, name, rating, matches FROM (
    SELECT pl.role, pr.player_id, pl.name, pr.rating, lr.matches,
           row_number() OVER (PARTITION BY pl.role ORDER BY pr.rating DESC, pr.player_id) AS rank
    FROM latest_rating lr JOIN profiles pr USING (player_id) JOIN players pl USING (player_id)
) WHERE rank <= 10
