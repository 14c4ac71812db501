SELECT year, month, count(*) AS fact_rows, CAST(sum(played_ms) AS BIGINT) AS total_played_ms,
       count(*) FILTER (is_new) AS added_rows, bool_or(is_new) AS rewritten
FROM delivered_facts
GROUP BY ALL
