SELECT field_name,
       count(*) FILTER (is_record AND value IS NULL) AS null_count,
       count(*) FILTER (is_record AND value = '') AS empty_count,
       count(*) FILTER (is_record) AS record_count
FROM (
    SELECT CAST(COLUMNS(* EXCLUDE (play_id, listener_id, received_at)) AS VARCHAR),
           end_time IS DISTINCT FROM 'end_time' AS is_record
    FROM plays
    UNION ALL BY NAME
    SELECT false AS is_record
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (is_record))))
GROUP BY ALL
