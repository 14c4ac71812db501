SELECT album_type, CAST(mark AS INT) AS second_mark,
       count(*) FILTER (played_ms >= 1000 * mark) AS plays_reaching,
       100 * plays_reaching / count(*) AS reaching_pct
FROM (
    SELECT album_type, played_ms, unnest(generate_series(0, 300, 10)) AS mark
    FROM plays
    WHERE end_time <> 'end_time' AND played_ms >= 0
)
GROUP BY album_type, mark
