WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY listener_id ORDER BY ended_at, play_id, received_at)
               AS nth
    FROM timed
),
stretches AS (
    SELECT *, nth - row_number() OVER (PARTITION BY listener_id, track_name ORDER BY nth) AS stretch
    FROM numbered
    WHERE track_name IS NOT NULL
)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY min(nth)) AS run_no,
       track_name, min(ended_at) AS first_end, max(ended_at) AS last_end, count(*) AS play_count,
       CAST(sum(played_ms) AS BIGINT) AS total_played_ms
FROM stretches
GROUP BY listener_id, track_name, stretch
HAVING count(*) >= 3
