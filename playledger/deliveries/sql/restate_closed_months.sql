WITH versions AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY play_id, received_at ORDER BY is_new DESC) = 1
),
counting AS MATERIALIZED (
    SELECT play_id, received_at, played_ms, end_year AS year, end_month AS month
    FROM versions
    WHERE end_time <> 'end_time' AND played_ms > 30000
      AND end_year BETWEEN 1 AND 9998 AND end_month BETWEEN 1 AND 12
),
moments AS (
    SELECT play_id, year, month, max(received_at) AS current_at,
           max(received_at) FILTER (received_at < make_date(year, month, 1) + INTERVAL 1 MONTH)
               AS closing_at
    FROM (SELECT DISTINCT play_id, year, month FROM counting) JOIN versions USING (play_id)
    GROUP BY play_id, year, month
),
standings AS (
    SELECT year, month, closing_at,
           max(played_ms) FILTER (received_at = closing_at) AS was,
           max(played_ms) FILTER (received_at = current_at) AS now
    FROM moments JOIN counting USING (play_id, year, month)
    GROUP BY play_id, year, month, closing_at
)
SELECT year, month, count(was) AS closed_plays, CAST(coalesce(sum(was), 0) AS BIGINT) AS closed_ms,
       count(now) FILTER (closing_at IS NULL) AS late_plays,
       count(now) FILTER (closing_at IS NOT NULL AND was IS NULL) AS corrected_in,
       count(was) FILTER (now IS NULL) AS corrected_out,
       count(now) AS current_plays, CAST(coalesce(sum(now), 0) AS BIGINT) AS current_ms
FROM standings
GROUP BY year, month
HAVING closed_plays + current_plays > 0
