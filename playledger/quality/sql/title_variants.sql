SELECT artist_name, track_name, play_count,
       CAST(sum(play_count) OVER variants AS BIGINT) AS group_plays,
       first(track_name) OVER (variants ORDER BY play_count DESC, track_name) AS preferred_name
FROM (
    SELECT artist_name, track_name, count(*) AS play_count,
           regexp_replace(trim(lower(nfc_normalize(track_name)), ' '), ' +', ' ', 'g') AS title
    FROM facts
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
    GROUP BY ALL
)
WINDOW variants AS (PARTITION BY artist_name, title)
QUALIFY count(*) OVER variants > 1
