SELECT CAST(grouping(year, album_type, release_country) AS INT) AS rolled_up,
       year, month, album_type, release_country, count(*) AS play_count,
       CAST(sum(played_ms) AS BIGINT) AS total_played_ms,
       count(DISTINCT listener_id) AS listener_count
FROM facts
GROUP BY CUBE ((year, month), album_type, release_country)
HAVING count(*) > 0
