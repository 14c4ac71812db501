WITH played AS (
    SELECT artist_name, album_name, track_name, count(*) AS plays
    FROM facts
    WHERE artist_name IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT DISTINCT artist_name, album_name, track_name, true AS is_listed
    FROM album_tracks JOIN albums USING (album_id)
    WHERE track_name IS NOT NULL
)
SELECT artist_name, album_name, track_name, if(is_listed, 'unplayed', 'unlisted') AS status,
       ifnull(plays, 0) AS play_count
FROM played FULL JOIN listed USING (artist_name, album_name, track_name)
WHERE plays IS NULL OR is_listed IS NULL
