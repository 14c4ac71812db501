WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         end_time,
                         '(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)'
                         || ' ([01]?\d|2[0-3])(:[0-5]\d){1,2}')
                     AND NOT contains(end_time, '0000')
                THEN try_strptime(
                    regexp_extract(end_time, '^[^:]*:\d\d'),
                    ['%m/%d/%Y %H:%M', '%m-%d-%Y %H:%M', '%Y-%m-%d %H:%M']) END AS ended
    FROM plays
    WHERE end_time <> 'end_time' AND played_ms > 30000
),
compared AS (
    SELECT play_id, received_at, ended,
           struct_pack(end_time, end_year, end_month, end_date, end_day, end_hour_utc, end_hour_pst)
               AS given,
           CASE WHEN ended IS NULL THEN given ELSE {
               end_time: strftime(ended, '%m/%d/%Y %H:%M'),
               end_year: CAST(year(ended) AS INT),
               end_month: CAST(month(ended) AS INT),
               end_date: CAST(day(ended) AS INT),
               end_day: dayname(ended),
               end_hour_utc: CAST(hour(ended) AS INT),
               end_hour_pst: CAST((hour(ended) + 16) % 24 AS INT)
           } END AS repaired
    FROM parsed
)
SELECT play_id, received_at, repaired.*,
       CASE WHEN ended IS NULL THEN 'unreadable'
            WHEN given IS NOT DISTINCT FROM repaired THEN 'unchanged'
            ELSE 'repaired' END AS status
FROM compared
