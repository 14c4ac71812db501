SELECT artist_name, album_name, CAST(count(*) AS INT) AS week_count,
       exp(regr_intercept(ln(plays), week_no)) AS opening_plays,
       exp(regr_slope(ln(plays), week_no)) AS weekly_factor
FROM (
    SELECT artist_name, album_name, week_no, count(*) AS plays
    FROM plays_since_release
    WHERE week_no BETWEEN 0 AND 11
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 4
