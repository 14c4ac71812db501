WITH first_editions AS (
    SELECT artist_name, album_name, CAST(year(release_date) AS INT) AS listed_year,
           nullif(release_country, '') AS listed_country, nullif(album_type, '') AS listed_type
    FROM albums
    QUALIFY row_number() OVER (PARTITION BY artist_name, album_name
                               ORDER BY release_date NULLS LAST, album_id) = 1
),
own AS (
    SELECT play_id, artist_name, album_name, release_year AS own_year,
           nullif(release_country, '') AS own_country, nullif(album_type, '') AS own_type
    FROM facts
)
SELECT play_id, artist_name, album_name, coalesce(own_year, listed_year) AS release_year,
       coalesce(own_country, listed_country) AS release_country,
       coalesce(own_type, listed_type) AS album_type,
       CAST(release_year IS DISTINCT FROM own_year AS INT)
           + CAST(release_country IS DISTINCT FROM own_country AS INT)
           + CAST(album_type IS DISTINCT FROM own_type AS INT) AS filled_fields
FROM own LEFT JOIN first_editions USING (artist_name, album_name)
WHERE own_year IS NULL OR own_country IS NULL OR own_type IS NULL
