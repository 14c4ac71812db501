SELECT year, month, album_type, count(*) AS play_count,
       (200 * sum(played_ms) + 3600000) // 7200000 / 100 AS total_played_h
FROM facts
WHERE year = 2025 AND month IN (11, 12) OR year = 2026 AND month IN (1, 2)
GROUP BY ALL
