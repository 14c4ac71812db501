SELECT *, if(completion_pct >= 99.5, 'editorial', 'short_form') AS placement
FROM (
    SELECT artist_name, track_name, count(*) AS play_count,
           (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100 AS completion_pct
    FROM facts
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY 10 * (rank() OVER (ORDER BY play_count DESC) - 1) < count(*) OVER ()
