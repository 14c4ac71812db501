SELECT release_year, album_type, count(track_name) AS song_count
FROM (SELECT DISTINCT release_year, album_type, track_name FROM facts)
GROUP BY ALL
HAVING release_year IS NOT NULL
ORDER BY ALL NULLS FIRST
