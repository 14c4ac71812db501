SELECT end_year AS year, end_month AS month, count(*) AS fact_rows,
       CAST(sum(played_ms) AS BIGINT) AS total_played_ms, avg(bpm) AS avg_bpm
FROM export_listens
WHERE dialect = 'quoted' AND end_year IS NOT NULL
GROUP BY ALL
