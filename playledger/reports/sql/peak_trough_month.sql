WITH periods AS (
    SELECT 'month' AS basis, CAST(NULL AS INT) AS year, month, count(*) AS play_count
    FROM facts WHERE month BETWEEN 1 AND 12 GROUP BY month
    UNION ALL
    SELECT 'year_month', year, month, count(*)
    FROM facts WHERE month BETWEEN 1 AND 12 GROUP BY year, month
)
SELECT basis, 'peak' AS extreme, year, month, play_count
FROM periods
QUALIFY row_number() OVER (PARTITION BY basis ORDER BY play_count DESC, year, month) = 1
UNION ALL
SELECT basis, 'trough', year, month, play_count
FROM periods
QUALIFY row_number() OVER (PARTITION BY basis ORDER BY play_count, year, month) = 1
