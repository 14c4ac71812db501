SELECT DISTINCT play_id, listener_id, end_time, artist_name, track_name, played_ms
FROM delivered_facts
