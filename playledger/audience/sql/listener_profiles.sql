SELECT listener_id, count(*) AS play_count,
       (200 * sum(played_ms) + 3600000) // 7200000 / 100 AS total_played_h,
       (200 * sum(heard_ms) + 1800 * count(*)) // (3600 * count(*)) / 100 AS completion_pct,
       count(DISTINCT (year, month)) FILTER (month IS NOT NULL) AS active_months,
       count(DISTINCT track_name) AS title_count,
       first(track_name ORDER BY of_track DESC, track_name) FILTER (track_name <> '') AS top_track,
       first(album_type ORDER BY of_type DESC, album_type) FILTER (album_type <> '')
           AS top_album_type,
       first(release_country ORDER BY of_country DESC, release_country)
           FILTER (release_country <> '') AS top_country
FROM (
    SELECT *, count(*) OVER (PARTITION BY listener_id, track_name) AS of_track,
           count(*) OVER (PARTITION BY listener_id, album_type) AS of_type,
           count(*) OVER (PARTITION BY listener_id, release_country) AS of_country
    FROM facts
)
GROUP BY listener_id
