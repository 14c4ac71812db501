SELECT album_type, week_no, count(*) AS play_count,
       count(DISTINCT (artist_name, album_name)) AS album_count,
       play_count / album_count AS plays_per_album
FROM plays_since_release
GROUP BY album_type, week_no
