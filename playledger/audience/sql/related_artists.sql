-- By brute force, which is only fit for checking small tables.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS size
    FROM (SELECT DISTINCT artist_name, listener_id FROM facts WHERE artist_name IS NOT NULL)
)
SELECT artist_name,
       CAST(row_number() OVER (PARTITION BY artist_name ORDER BY jaccard DESC, related_artist)
            AS INT) AS related_rank,
       related_artist, shared_listeners, jaccard
FROM (
    SELECT a.artist_name, b.artist_name AS related_artist, count(*) AS shared_listeners,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences AS a
    JOIN audiences AS b ON a.listener_id = b.listener_id AND a.artist_name <> b.artist_name
    GROUP BY a.artist_name, b.artist_name, a.size, b.size
    HAVING count(*) >= 2
)
QUALIFY related_rank <= 10
