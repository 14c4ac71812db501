SELECT artist_name, album_name, day_no, count(*) AS play_count,
       CAST(sum(played_ms) AS BIGINT) AS total_played_ms
FROM plays_since_release
WHERE day_no BETWEEN 0 AND 6
GROUP BY ALL
