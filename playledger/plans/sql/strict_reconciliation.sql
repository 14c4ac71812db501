SELECT year, month,
       count(*) AS detail_streams, CAST(sum(played_ms) AS BIGINT) AS detail_ms,
       count(*) FILTER (NOT is_new) AS snapshot_streams,
       CAST(sum(if(is_new, 0, played_ms)) AS BIGINT) AS snapshot_ms,
       CAST(sum(if(is_new, played_ms, 0)) AS BIGINT) AS difference_ms,
       NOT bool_or(is_new) AS ok
FROM delivered_facts
GROUP BY ALL
