WITH windows AS (
    SELECT artist_name,
           CAST(unnest(generate_series(min(play_day), max(play_day), INTERVAL 1 DAY)) AS DATE)
               AS window_start
    FROM timed
    GROUP BY artist_name
),
days AS (
    SELECT artist_name, play_day, count(*) AS plays FROM timed GROUP BY ALL
)
SELECT artist_name, window_start,
       CAST(sum(plays) FILTER (play_day >= window_start) AS BIGINT) AS play_count,
       CAST(sum(plays) FILTER (play_day < window_start) AS BIGINT) AS previous_count
FROM windows JOIN days USING (artist_name)
WHERE play_day BETWEEN window_start - 7 AND window_start + 6
GROUP BY ALL
HAVING previous_count >= 10 AND play_count >= 2 * previous_count
