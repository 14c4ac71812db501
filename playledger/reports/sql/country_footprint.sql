SELECT *, (2000 * cnt + sum(cnt) OVER ()) // nullif(2 * sum(cnt) OVER (), 0) / 10 AS pct
FROM (
    SELECT release_country, count(album_name) AS cnt
    FROM (SELECT DISTINCT release_country, album_name FROM facts WHERE release_country <> '')
    GROUP BY ALL
)
