-- event_tags: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT event_uid, coalesce(list_filter([t.id FOR t IN tags], lambda x: x IS NOT NULL), []::INTEGER[]) AS tag_ids,
       len(coalesce(list_filter([t.id FOR t IN tags], lambda x: x IS NOT NULL), []::INTEGER[]))::INTEGER AS n_tags
FROM ev
