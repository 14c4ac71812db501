WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no, [artist_name, album_name, track_name] AS names
    FROM facts
),
listings AS (
    SELECT *, [artist_name, album_name, track_name] AS names
    FROM album_tracks JOIN albums USING (album_id)
    WHERE track_name IS NOT NULL
)
SELECT play_id, received_at, album_id, track_id,
       CASE WHEN track_id IS NULL THEN 'unmatched'
            WHEN played.names = listed.names THEN 'exact'
            ELSE 'variant' END AS match_kind
FROM numbered AS played
LEFT JOIN listings AS listed
    ON [regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g') FOR name IN played.names]
     = [regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g') FOR name IN listed.names]
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY match_kind,
             coalesce(listed.release_country = nullif(played.release_country, ''), false) DESC,
             release_date NULLS LAST, track_id
) = 1
