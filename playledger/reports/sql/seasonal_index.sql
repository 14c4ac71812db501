SELECT CAST(month(play_day) AS INT) AS month, count(DISTINCT play_day) AS day_count,
       count(*) AS play_count, play_count / day_count AS plays_per_day,
       plays_per_day / (SELECT count(*) / count(DISTINCT play_day) FROM timed) AS seasonal_index
FROM timed
GROUP BY 1
