SELECT CASE WHEN is_new THEN 'new_plays' ELSE 'plays' END AS source,
       end_year AS year, end_month AS month, count(*) AS staged_rows,
       CAST(sum(played_ms) AS BIGINT) AS staged_ms,
       count(DISTINCT nullif(track_name, '')) AS title_count,
       CASE WHEN end_year IS NOT NULL AND end_month IS NOT NULL
            THEN (200 * sum(played_ms) + 60000) // 120000 / 100 END AS reported_minutes
FROM deliveries
WHERE end_time <> 'end_time' AND played_ms > 30000
GROUP BY is_new, end_year, end_month
