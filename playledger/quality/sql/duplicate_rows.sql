SELECT CAST(ifnull(sum(copies), 0) AS BIGINT) AS record_count, count(*) AS distinct_records,
       record_count - distinct_records AS duplicate_records,
       count(*) FILTER (copies > 1) AS repeated_groups
FROM (
    SELECT * EXCLUDE (play_id, received_at), count(*) AS copies
    FROM plays
    WHERE end_time IS DISTINCT FROM 'end_time'
    GROUP BY ALL
)
