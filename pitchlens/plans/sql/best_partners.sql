-- best_partners: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT p1 AS player_id, rank::INTEGER AS rank, p2 AS partner_id, chemistry, shared_matches FROM (
    SELECT *, row_number() OVER (PARTITION BY p1 ORDER BY chemistry DESC, p2) AS rank FROM chemistry
) WHERE rank <= 3
