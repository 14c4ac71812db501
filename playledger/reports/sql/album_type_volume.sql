SELECT album_type, count(*) AS total_streams
FROM facts
GROUP BY ALL
ORDER BY total_streams DESC, album_type NULLS FIRST
