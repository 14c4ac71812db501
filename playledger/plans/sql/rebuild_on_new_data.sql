SELECT year, month, count(*) AS fact_rows, CAST(sum(played_ms) AS BIGINT) AS total_played_ms,
       count(*) AS summary_streams
FROM delivered_facts
WHERE is_new
GROUP BY ALL
