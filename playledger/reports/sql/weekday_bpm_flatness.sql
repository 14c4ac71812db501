SELECT artist_name, count(*) AS play_count, CAST(count(DISTINCT end_day) AS INT) AS day_count,
       min(day_mean) AS lowest_day_bpm, max(day_mean) AS highest_day_bpm,
       CASE WHEN day_count = 1 OR bool_and(bpm = day_mean) THEN NULL
            WHEN lowest_day_bpm = highest_day_bpm THEN 0
            ELSE sum((day_mean - week_mean) ** 2) / (day_count - 1)
                 / (sum((bpm - day_mean) ** 2) / (play_count - day_count)) END AS f_statistic
FROM (
    SELECT artist_name, end_day, bpm,
           avg(bpm) OVER (PARTITION BY artist_name, end_day) AS day_mean,
           avg(bpm) OVER (PARTITION BY artist_name) AS week_mean
    FROM facts
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
      AND end_day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
)
GROUP BY artist_name
