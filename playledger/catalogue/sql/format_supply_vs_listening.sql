SELECT coalesce(supply.album_type, demand.album_type) AS album_type,
       ifnull(supply.n, 0) AS album_count, ifnull(demand.n, 0) AS play_count,
       100 * album_count / sum(supply.n) OVER () AS album_pct,
       100 * play_count / sum(demand.n) OVER () AS play_pct
FROM (SELECT album_type, count(*) AS n FROM albums GROUP BY ALL) AS supply
FULL JOIN (SELECT album_type, count(*) AS n FROM facts GROUP BY ALL) AS demand
    ON supply.album_type IS NOT DISTINCT FROM demand.album_type
