SELECT album_id, albums.artist_name, release_date,
       count(*) FILTER (play_day < release_date) AS plays_before,
       count(*) FILTER (play_day >= release_date) AS plays_after,
       plays_after / nullif(plays_before, 0) AS lift
FROM albums
LEFT JOIN timed
    ON timed.artist_name = albums.artist_name
   AND play_day BETWEEN release_date - 28 AND release_date + 27
WHERE release_date - 28 >= (SELECT min(play_day) FROM timed)
  AND release_date + 27 <= (SELECT max(play_day) FROM timed)
GROUP BY album_id, albums.artist_name, release_date
