SELECT listener_id, max(play_day) AS last_day,
       CAST((SELECT max(play_day) FROM timed) - max(play_day) AS INT) AS idle_days,
       count(*) AS play_count,
       first(artist_name ORDER BY of_artist DESC, artist_name) FILTER (artist_name IS NOT NULL)
           AS top_artist
FROM (SELECT *, count(*) OVER (PARTITION BY listener_id, artist_name) AS of_artist FROM timed)
GROUP BY listener_id
HAVING (SELECT max(play_day) FROM timed) - max(play_day) >= 30
