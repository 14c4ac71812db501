SELECT end_day, CAST(end_hour_utc AS INT) AS end_hour_utc, n AS play_count,
       (200 * ms + 60000 * n) // nullif(120000 * n, 0) / 100 AS average_min_played,
       100 * n / nullif(sum(n) OVER (PARTITION BY end_day), 0) AS day_pct
FROM (
    SELECT end_day, end_hour_utc, count(played_ms) AS n, sum(played_ms) AS ms
    FROM (
        SELECT end_day, unnest(range(24)) AS end_hour_utc
        FROM unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
            AS week(end_day)
    )
    LEFT JOIN facts USING (end_day, end_hour_utc)
    GROUP BY ALL
)
