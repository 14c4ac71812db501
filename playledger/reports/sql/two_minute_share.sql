SELECT count(*) AS play_count, count(*) FILTER (played_ms >= 120000) AS two_minute_plays,
       (2000 * two_minute_plays + play_count) // nullif(2 * play_count, 0) / 10 AS two_minute_pct
FROM facts
