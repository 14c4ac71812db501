SELECT release_year, count(DISTINCT album_type) AS format_count
FROM facts
WHERE release_year IS NOT NULL
GROUP BY ALL
