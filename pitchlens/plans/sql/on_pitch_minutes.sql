-- on_pitch_minutes: reference SQL (DuckDB) over the archive tables.
WITH {common}
SELECT match_id, player_id, on_minute, off_minute, greatest(0, off_minute - on_minute)::INTEGER AS minutes,
       greatest(0, off_minute - on_minute) / 90.0::DOUBLE AS weight
FROM playing_time
