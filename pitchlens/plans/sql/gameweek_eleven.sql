-- gameweek_eleven: reference SQL (DuckDB) over the archive tables.
-- Every legal formation is filled with the best players of each role; the one with most points wins.
WITH {common},
points AS (
    SELECT h.gameweek, p.player_id, pl.role, sum(p.perf) AS points
    FROM perf p JOIN headers h USING (match_id) JOIN players pl USING (player_id)
    WHERE h.gameweek IS NOT NULL
    GROUP BY ALL HAVING sum(p.perf) IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gameweek, role ORDER BY points DESC, player_id) AS place FROM points
),
formations AS (
    SELECT d, m, 10 - d - m AS f FROM range(3, 6) a(d), range(2, 6) b(m) WHERE 10 - d - m BETWEEN 1 AND 3
),
elevens AS (
    SELECT gameweek, d, m, f, sum(points) AS total
    FROM ranked, formations
    WHERE place <= CASE role WHEN 'Goalkeeper' THEN 1 WHEN 'Defender' THEN d WHEN 'Midfielder' THEN m WHEN 'Forward' THEN f ELSE 0 END
    GROUP BY ALL HAVING count(*) = 11
),
best AS (
    SELECT * FROM elevens QUALIFY row_number() OVER (PARTITION BY gameweek ORDER BY total DESC) = 1
)
SELECT r.gameweek, r.player_id, r.role, r.points
FROM ranked r JOIN best b USING (gameweek)
WHERE r.place <= CASE r.role WHEN 'Goalkeeper' THEN 1 WHEN 'Defender' THEN b.d WHEN 'Midfielder' THEN b.m WHEN 'Forward' THEN b.f ELSE 0 END
