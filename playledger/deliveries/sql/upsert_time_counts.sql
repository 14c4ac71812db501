SELECT * EXCLUDE (n, added, ms), n AS number_of_streams, added AS added_streams,
       CAST(ms AS BIGINT) AS total_time_played_ms,
       (200 * ms + 3600000) // 7200000 / 100 AS total_time_played_h,
       (200 * ms + n) // (2 * n) / 100 AS average_ms_played,
       (200 * ms + 60000 * n) // (120000 * n) / 100 AS average_min_played
FROM (
    SELECT end_year, end_month, written_day AS end_date, end_day, end_hour_utc, end_hour_pst,
           count(*) AS n, count(*) FILTER (is_new) AS added, sum(played_ms) AS ms
    FROM delivered_facts
    GROUP BY ALL
)
