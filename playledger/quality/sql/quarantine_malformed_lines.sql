SELECT file_id, line_no,
       CASE WHEN len(fields) < 16 THEN 'too_few_fields'
            WHEN len(fields) > 16 THEN 'too_many_fields'
            WHEN list_bool_or([
                     NOT regexp_full_match(fields[i], '[+-]?[0-9]+')
                     OR if(i = 14, try_cast(fields[i] AS BIGINT), try_cast(fields[i] AS INT)) IS NULL
                     FOR i IN [2, 3, 4, 6, 7, 11, 14] IF fields[i] <> ''
                 ]) THEN 'bad_integer' END AS reason,
       line_text
FROM export_fields
WHERE dialect = 'quoted' AND line_text <> '' AND fields[1] <> 'end_time' AND reason IS NOT NULL
