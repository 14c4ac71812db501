SELECT * EXCLUDE (play_id, listener_id, received_at, end_year, end_month, end_date,
                  is_new, heard_ms, written_day, year, month),
       year, month
FROM facts
