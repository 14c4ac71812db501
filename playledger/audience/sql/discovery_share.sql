SELECT CAST(date_trunc('month', play_day) AS DATE) AS month_start, count(*) AS play_count,
       count(*) FILTER (nth = 1) AS discoveries, 100 * discoveries / play_count AS discovery_pct
FROM (
    SELECT play_day,
           row_number() OVER (PARTITION BY listener_id, artist_name, track_name ORDER BY ended_at)
               AS nth
    FROM timed
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
)
GROUP BY month_start
