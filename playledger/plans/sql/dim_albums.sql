SELECT * EXCLUDE (n, ms, heard), n AS number_of_streams,
       (200 * ms + 60000) // 120000 / 100 AS total_time_played,
       (200 * ms + 3600000) // 7200000 / 100 AS total_time_played_h,
       ms / n AS average_ms_played,
       (200 * ms + 60000 * n) // (120000 * n) / 100 AS average_ms_played_min,
       '3:30' AS song_length_min,
       (200 * heard + 1800 * n) // (3600 * n) / 100 AS avg_percent_song_played
FROM (
    SELECT release_year, album_type, album_name, track_name, min(bpm) AS bpm,
           count(*) AS n, sum(played_ms) AS ms, sum(heard_ms) AS heard
    FROM facts
    GROUP BY ALL
)
