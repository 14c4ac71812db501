SELECT layer, CASE WHEN layer = 'cleaned' THEN listens ELSE dated END AS play_count,
       CASE WHEN layer = 'fact_streams_detail' THEN listens - dated ELSE 0 END AS removed
FROM (
    SELECT unnest(['cleaned', 'fact_streams_detail', 'dim_time_counts', 'dim_albums']) AS layer,
           count(*) AS listens, count(end_year) AS dated
    FROM deliveries
    WHERE end_time <> 'end_time' AND played_ms > 30000
)
