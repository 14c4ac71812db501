WITH months AS (
    SELECT year, month, count(*) AS plays FROM facts GROUP BY ALL
)
SELECT this.year, this.month, this.plays AS stream_velocity, earlier.plays AS previous_velocity,
       100 * (this.plays - earlier.plays) / earlier.plays AS change_pct
FROM months AS this
LEFT JOIN months AS earlier
    ON this.month BETWEEN 1 AND 12
   AND earlier.year = if(this.month = 1, CAST(this.year AS BIGINT) - 1, this.year)
   AND earlier.month = if(this.month = 1, 12, CAST(this.month AS BIGINT) - 1)
