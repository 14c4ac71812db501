SELECT listener_id,
       CAST(row_number() OVER (PARTITION BY listener_id ORDER BY freq DESC, track_name NULLS FIRST)
            AS INT) AS chart_rank,
       track_name, freq
FROM (SELECT listener_id, track_name, count(*) AS freq FROM facts GROUP BY ALL)
QUALIFY chart_rank <= 15
