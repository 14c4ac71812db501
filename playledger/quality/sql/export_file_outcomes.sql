SELECT file_id, count(*) AS line_count,
       count(*) FILTER (line_text = '') AS empty_lines,
       count(*) FILTER (end_time = 'end_time') AS header_lines,
       count(*) FILTER (line_text <> '' AND end_time IS NULL
                        OR end_time <> 'end_time' AND played_ms IS NULL) AS unusable_lines,
       count(*) FILTER (end_time <> 'end_time' AND played_ms <= 30000) AS short_lines,
       count(*) FILTER (end_time <> 'end_time' AND played_ms > 30000) AS kept_lines
FROM export_records
WHERE dialect = 'quoted'
GROUP BY ALL
