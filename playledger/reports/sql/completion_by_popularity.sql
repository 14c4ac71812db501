SELECT CAST(2 ** floor(log2(plays + 0.5)) AS BIGINT) AS fewest_plays,
       count(DISTINCT (artist_name, track_name)) AS track_count, count(*) AS play_count,
       (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100 AS completion_pct
FROM (
    SELECT *, count(*) OVER (PARTITION BY artist_name, track_name) AS plays
    FROM facts
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
)
GROUP BY ALL
