SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_name NULLS FIRST) AS INT)
           AS chart_rank,
       track_name, count(*) AS freq,
       (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100 AS completion_pct
FROM facts
GROUP BY track_name
QUALIFY chart_rank <= 15
