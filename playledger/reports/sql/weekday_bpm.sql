SELECT end_day,
       list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
                     end_day) AS day_order,
       avg(bpm) AS avg_bpm
FROM facts
GROUP BY ALL
ORDER BY day_order NULLS LAST, end_day NULLS FIRST
