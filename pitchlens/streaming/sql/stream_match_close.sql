-- stream_match_close: reference SQL (DuckDB) over feed_lines and players.
WITH {common}
SELECT match_id, header_seq, closed_by_seq, on_time, late, on_time > 0 AS rated FROM close_counts
