WITH listeners AS (
    SELECT listener_id,
           max(received_at) + INTERVAL 180 DAY >= (SELECT max(received_at) FROM plays) AS stays
    FROM plays
    GROUP BY listener_id
)
SELECT year, month, count(*) FILTER (NOT stays) AS erased_rows,
       count(*) FILTER (stays) AS fact_rows,
       CAST(coalesce(sum(played_ms) FILTER (stays), 0) AS BIGINT) AS total_played_ms,
       count(DISTINCT listener_id) FILTER (stays) AS listener_count,
       count(*) FILTER (stays) AS summary_streams
FROM facts JOIN listeners USING (listener_id)
GROUP BY year, month
