SELECT track_name, count(*) AS freq
FROM facts
GROUP BY ALL
ORDER BY freq DESC, track_name NULLS FIRST
LIMIT 15
