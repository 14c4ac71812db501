WITH starts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT listener_id, CAST(date_trunc('month', min(play_day)) AS DATE) AS cohort_month
        FROM timed
        GROUP BY ALL
    )
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, play_day) AS INT) AS months_since,
       count(DISTINCT listener_id) AS active_listeners, cohort_size,
       100 * active_listeners / cohort_size AS retained_pct
FROM timed JOIN starts USING (listener_id)
GROUP BY cohort_month, months_since, cohort_size
