SELECT CAST(received_at AS DATE) AS received_day, count(*) AS row_count,
       count(*) FILTER (kept IS NOT TRUE) AS removed_rows,
       count(*) FILTER (kept AND ended_at IS NULL) AS untimed_rows,
       count(*) FILTER (kept AND received_at > ended_at + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (kept AND received_at <= ended_at + INTERVAL 24 HOUR) AS on_time_rows
FROM (SELECT *, end_time <> 'end_time' AND played_ms > 30000 AS kept FROM clocked_plays)
GROUP BY ALL
