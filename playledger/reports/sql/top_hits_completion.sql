SELECT track_name, count(*) AS number_of_streams,
       (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100
           AS avg_percent_song_played
FROM facts
GROUP BY release_year, album_type, album_name, track_name
ORDER BY number_of_streams DESC, track_name NULLS FIRST, album_name NULLS FIRST,
         album_type NULLS FIRST, release_year NULLS FIRST
LIMIT 8
