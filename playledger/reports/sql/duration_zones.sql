SELECT if(played_ms < 120000, '30s-2m (Dropout)', '2m+ (Conversion)') AS duration_zone,
       count(*) AS log_cnt
FROM facts
GROUP BY ALL
