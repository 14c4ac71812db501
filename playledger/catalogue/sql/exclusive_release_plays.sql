WITH released AS (
    SELECT DISTINCT artist_name, album_name, release_country,
           count(DISTINCT release_country) OVER (PARTITION BY artist_name, album_name) = 1
               AS is_exclusive
    FROM albums
    WHERE release_country <> ''
)
SELECT release_country, is_exclusive, count(DISTINCT (artist_name, album_name)) AS album_count,
       count(play_id) AS play_count,
       (200 * play_count + album_count) // (2 * album_count) / 100 AS plays_per_album
FROM released LEFT JOIN facts USING (artist_name, album_name, release_country)
GROUP BY release_country, is_exclusive
