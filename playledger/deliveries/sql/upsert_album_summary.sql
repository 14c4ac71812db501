SELECT release_year, album_type, album_name, track_name, count(*) AS number_of_streams,
       (200 * sum(played_ms) + 60000) // 120000 / 100 AS total_time_played,
       (200 * sum(least(played_ms, 180000)) + 1800 * count(*)) // (3600 * count(*)) / 100
           AS avg_percent_song_played
FROM current_facts
GROUP BY ALL
