WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY freq DESC, track_name) AS place
    FROM (
        SELECT year, month, track_name, count(*) AS freq
        FROM facts
        WHERE month BETWEEN 1 AND 12 AND track_name IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.year, this.month, CAST(this.place AS INT) AS chart_rank, this.track_name, this.freq,
       earlier.place AS previous_rank
FROM places AS this
LEFT JOIN places AS earlier
    ON earlier.track_name = this.track_name
   AND earlier.year = if(this.month = 1, this.year - 1, this.year)
   AND earlier.month = if(this.month = 1, 12, this.month - 1)
WHERE this.place <= 15
