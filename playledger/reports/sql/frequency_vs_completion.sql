SELECT *, rank() OVER (ORDER BY play_count DESC) AS frequency_rank,
       rank() OVER (ORDER BY completion_pct DESC) AS completion_rank
FROM (
    SELECT track_name, count(*) AS play_count,
           (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100 AS completion_pct
    FROM facts
    GROUP BY ALL
)
