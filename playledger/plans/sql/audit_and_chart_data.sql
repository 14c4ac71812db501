UNPIVOT (
    SELECT count(DISTINCT (year, month)) FILTER (month IS NOT NULL) AS monthly_reconciliation,
           count(DISTINCT (release_year, album_type)) FILTER (release_year IS NOT NULL)
               AS release_mix,
           count(DISTINCT [end_day]) AS weekday_bpm,
           count(DISTINCT nullif(release_country, '')) AS country_footprint,
           least(15, count(DISTINCT [track_name])) AS top_tracks,
           least(8, count(DISTINCT (release_year, album_type, album_name, track_name)))
               AS top_hits_completion,
           count(DISTINCT [album_type]) AS album_type_volume,
           count(DISTINCT played_ms < 120000) AS duration_zones,
           count(DISTINCT [month]) AS monthly_volume
    FROM facts
) ON COLUMNS(*) INTO NAME dataset VALUE row_count
