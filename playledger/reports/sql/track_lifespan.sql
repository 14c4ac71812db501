SELECT artist_name, track_name, count(*) AS play_count, count(DISTINCT play_day) AS active_days,
       min(play_day) AS first_day,
       first(play_day ORDER BY day_plays DESC, play_day) AS peak_day,
       list(play_day ORDER BY play_day)[(count(*) + 1) // 2] AS half_day,
       max(play_day) AS last_day
FROM (
    SELECT *, count(*) OVER (PARTITION BY artist_name, track_name, play_day) AS day_plays
    FROM timed
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
)
GROUP BY artist_name, track_name
