-- By transitive closure, which is only fit for checking small tables.
WITH RECURSIVE songs AS (
    SELECT DISTINCT album_id, artist_name, track_name FROM album_tracks JOIN albums USING (album_id)
),
reachable(album_id, relative) AS (
    SELECT album_id, album_id FROM albums
    UNION
    SELECT reachable.album_id, other.album_id
    FROM reachable
    JOIN songs AS own ON own.album_id = reachable.relative
    JOIN songs AS other USING (artist_name, track_name)
)
SELECT album_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY ALL
