SELECT count(*) AS raw_records,
       count(*) FILTER (end_time IS NULL OR played_ms IS NULL) AS removed_unusable,
       count(end_time) FILTER (played_ms <= 30000) AS removed_short,
       count(end_time) FILTER (played_ms > 30000) AS retained,
       (20000 * (removed_unusable + removed_short) + raw_records)
           // nullif(2 * raw_records, 0) / 100 AS removed_pct,
       (20000 * retained + raw_records) // nullif(2 * raw_records, 0) / 100 AS retained_pct
FROM plays
WHERE end_time IS DISTINCT FROM 'end_time'
