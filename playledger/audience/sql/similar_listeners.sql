-- By brute force, which is only fit for checking small tables.
WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id) AS size
    FROM (
        SELECT DISTINCT listener_id, artist_name, track_name
        FROM facts
        WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
    )
    QUALIFY size >= 10
)
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS shared_tracks,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tastes AS a JOIN tastes AS b USING (artist_name, track_name)
WHERE a.listener_id < b.listener_id
GROUP BY a.listener_id, b.listener_id, a.size, b.size
HAVING jaccard >= 0.5
