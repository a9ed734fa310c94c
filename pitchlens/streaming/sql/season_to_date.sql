-- season_to_date: reference SQL (DuckDB) over all football tables.
-- The live round starts from the profiles after the archive; duels are counted over both.
WITH archived AS (
    SELECT * FROM ({player_profiles})
),
archive_duels AS (
    SELECT player_id, sum(duels_won) AS won, sum(duels_neutral) AS neutral, sum(total_duels) AS total
    FROM ({duel_counts}) GROUP BY player_id
),
live_duels AS (
    SELECT player_id, sum(duels_won) AS won, sum(duels_neutral) AS neutral, sum(total_duels) AS total
    FROM ({stream_match_metrics}) GROUP BY player_id
),
players AS (
    SELECT * FROM archived
),
season AS (
    SELECT * FROM ({stream_player_profiles})
)
SELECT s.* REPLACE (
    CASE WHEN coalesce(a.total, 0) + coalesce(l.total, 0) = 0 THEN s.duel_eff
         ELSE (coalesce(a.won, 0) + coalesce(l.won, 0) + 0.5::DOUBLE * (coalesce(a.neutral, 0) + coalesce(l.neutral, 0)))
              / (coalesce(a.total, 0) + coalesce(l.total, 0))::DOUBLE END AS duel_eff)
FROM season s LEFT JOIN archive_duels a USING (player_id) LEFT JOIN live_duels l USING (player_id)
