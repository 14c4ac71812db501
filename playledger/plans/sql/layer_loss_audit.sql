SELECT unnest(['raw', 'cleaned', 'fact_streams_detail', 'dim_time_counts', 'dim_albums']) AS layer,
       unnest([raw, cleaned, dated, dated, dated]) AS play_count,
       unnest([0, raw - cleaned, cleaned - dated, 0, 0]) AS removed
FROM (
    SELECT count(*) AS raw,
           count(*) FILTER (end_time <> 'end_time' AND played_ms > 30000) AS cleaned,
           (SELECT count(*) FROM facts) AS dated
    FROM plays
)
