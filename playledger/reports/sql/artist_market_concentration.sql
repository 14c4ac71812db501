SELECT artist_name,
       CAST(row_number() OVER (artist ORDER BY album_count DESC, release_country) AS INT)
           AS market_rank,
       release_country, album_count,
       (2000 * album_count + sum(album_count) OVER artist)
           // (2 * sum(album_count) OVER artist) / 10 AS album_pct
FROM (
    SELECT artist_name, release_country, count(DISTINCT album_name) AS album_count
    FROM facts
    WHERE artist_name IS NOT NULL AND album_name IS NOT NULL AND release_country <> ''
    GROUP BY ALL
)
WINDOW artist AS (PARTITION BY artist_name)
QUALIFY market_rank <= 2
