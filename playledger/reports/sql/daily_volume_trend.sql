WITH calendar AS (
    SELECT artist_name,
           CAST(unnest(generate_series(min(play_day), max(play_day), INTERVAL 1 DAY)) AS DATE)
               AS play_day
    FROM timed
    WHERE artist_name IS NOT NULL
    GROUP BY artist_name
)
SELECT *, avg(play_count) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
       CAST(sum(play_count) OVER by_day AS BIGINT) AS running_plays
FROM (
    SELECT artist_name, play_day, count(play_id) AS play_count
    FROM calendar LEFT JOIN timed USING (artist_name, play_day)
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY artist_name ORDER BY play_day)
