WITH lengths AS (
    SELECT artist_name, album_name, track_name, max(length_ms) AS length_ms
    FROM album_tracks JOIN albums USING (album_id)
    WHERE length_ms > 0
    GROUP BY ALL
)
SELECT artist_name, album_name, track_name, count(*) AS play_count, length_ms,
       (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100 AS nominal_pct,
       (20000 * sum(least(played_ms, length_ms)) + sum(length_ms)) // (2 * sum(length_ms)) / 100
           AS true_pct
FROM facts LEFT JOIN lengths USING (artist_name, album_name, track_name)
WHERE artist_name IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
GROUP BY artist_name, album_name, track_name, length_ms
