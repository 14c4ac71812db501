SELECT duration_zone, count(*) AS log_cnt, count(*) - count(played_ms) AS unknown_cnt
FROM plays
JOIN (VALUES (0, 9999, '0-10s (Bounce)'),
             (10000, 29999, '10-30s (Intro Filter)'),
             (30000, 119999, '30s-2m (Dropout)'),
             (120000, 120000, '2m+ (Conversion)')) AS zones(first_ms, last_ms, duration_zone)
    ON greatest(0, least(ifnull(played_ms, 120000), 120000)) BETWEEN first_ms AND last_ms
WHERE end_time <> 'end_time'
GROUP BY ALL
