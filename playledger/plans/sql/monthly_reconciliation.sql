SELECT year, month, minutes AS detail_calculated_minutes, minutes AS snapshot_recorded_minutes
FROM (
    SELECT year, month, (200 * sum(played_ms) + 60000) // 120000 / 100 AS minutes
    FROM facts
    WHERE month IS NOT NULL
    GROUP BY ALL
)
ORDER BY year, month
