SELECT * EXCLUDE (play_id, listener_id, received_at),
       CAST(length(track_name) % 20 * 3 + 80 AS INT) AS bpm
FROM plays
WHERE end_time <> 'end_time' AND played_ms > 30000
