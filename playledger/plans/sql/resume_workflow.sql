SELECT unnest(['cleaned', 'fact_streams_detail', 'dim_time_counts', 'dim_albums']) AS layer,
       unnest([cleaned, dated, dated, dated]) AS play_count,
       unnest([1, 1, 2, 2]) AS written_in_run
FROM (
    SELECT count(*) AS cleaned, count(end_year) AS dated FROM export_listens WHERE dialect = 'quoted'
)
