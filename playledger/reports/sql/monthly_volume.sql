SELECT month, count(*) AS stream_velocity FROM facts GROUP BY ALL ORDER BY month NULLS FIRST
