-- Durations are read to 18 decimals here; the query itself is exact for any number of them.
WITH checks AS (
    SELECT unnest([
        {'field_name': 'end_year', 'given': end_year IS NOT NULL, 'ok': end_year = year(ended_at)},
        ('end_month', end_month IS NOT NULL, end_month = month(ended_at)),
        ('end_date', end_date IS NOT NULL, end_date = day(ended_at)),
        ('end_day', end_day <> '', end_day = dayname(ended_at)),
        ('end_hour_utc', end_hour_utc IS NOT NULL, end_hour_utc = hour(ended_at)),
        ('end_hour_pst', end_hour_pst IS NOT NULL, end_hour_pst = (hour(ended_at) + 16) % 24),
        ('played_min', played_min <> '', regexp_full_match(played_min, '\d+(\.\d+)?')
            AND abs(try_cast(played_min AS DECIMAL(30, 18)) * 60000 - played_ms) < 600),
        ('played_h', played_h <> '', regexp_full_match(played_h, '\d+(\.\d+)?')
            AND abs(try_cast(played_h AS DECIMAL(30, 18)) * 3600000 - played_ms) < 36000)
    ], recursive := true)
    FROM clocked_plays
    WHERE ended_at IS NOT NULL AND played_ms >= 0
)
SELECT field_name, count(*) FILTER (ok) AS ok_count,
       count(*) FILTER (given AND ok IS NOT TRUE) AS wrong_count,
       count(checks.field_name) FILTER (given IS NOT TRUE) AS missing_count
FROM unnest(['end_year', 'end_month', 'end_date', 'end_day', 'end_hour_utc', 'end_hour_pst',
             'played_min', 'played_h']) AS checked(field_name)
LEFT JOIN checks USING (field_name)
GROUP BY ALL
