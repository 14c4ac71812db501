SELECT date_trunc('hour', ended_at) AS hour_start, count(*) AS number_of_streams,
       CAST(sum(played_ms) AS BIGINT) AS total_time_played_ms,
       (200 * sum(played_ms) + 60000 * count(*)) // (120000 * count(*)) / 100 AS average_min_played
FROM timed
GROUP BY ALL
