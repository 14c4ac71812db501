UNPIVOT (
    SELECT count(DISTINCT (release_year, album_type, album_name, track_name)) AS dim_albums,
           count(DISTINCT (year, month, written_day, end_day, end_hour_utc, end_hour_pst))
               AS dim_time_counts
    FROM facts
) ON COLUMNS(*) INTO NAME table_verification VALUE total_records
