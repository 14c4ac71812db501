SELECT year, month, fact_rows,
       minutes AS detail_calculated_minutes, minutes AS snapshot_recorded_minutes
FROM (
    SELECT end_year AS year, end_month AS month, count(*) AS fact_rows,
           (200 * sum(played_ms) + 60000) // 120000 / 100 AS minutes
    FROM export_listens
    WHERE dialect = 'quoted' AND end_year IS NOT NULL
    GROUP BY ALL
)
