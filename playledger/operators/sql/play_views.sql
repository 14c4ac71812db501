-- The views of the input tables that the queries' SQL definitions build on.
-- In those definitions, (200 * x + y) // (2 * y) / 100 is x / y rounded half up to two decimals.
WITH deliveries AS NOT MATERIALIZED (
    SELECT *, false AS is_new FROM plays
    UNION ALL
    SELECT *, true FROM new_plays
),
delivered_facts AS NOT MATERIALIZED (
    SELECT *, end_year AS year, end_month AS month,
           CAST(3 * length(track_name) % 60 + 80 AS INT) AS bpm,
           least(played_ms, 180000) AS heard_ms,
           CASE WHEN regexp_full_match(end_time[4:5], '[0-9]{2}')
                THEN CAST(end_time[4:5] AS INT) END AS written_day
    FROM deliveries
    WHERE end_time <> 'end_time' AND played_ms > 30000 AND end_year IS NOT NULL
),
facts AS NOT MATERIALIZED (
    SELECT * FROM delivered_facts WHERE NOT is_new
),
clocked_plays AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(end_time, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
                     AND end_time[7:10] <> '0000'
                THEN try_strptime(end_time, '%m/%d/%Y %H:%M') END AS ended_at
    FROM plays
),
timed AS NOT MATERIALIZED (
    SELECT *, CAST(ended_at AS DATE) AS play_day
    FROM clocked_plays
    WHERE ended_at IS NOT NULL AND played_ms > 30000 AND end_year IS NOT NULL
),
session_plays AS NOT MATERIALIZED (
    SELECT *, max(opened_at) OVER (PARTITION BY listener_id ORDER BY ended_at) AS first_end
    FROM (
        SELECT *,
               CASE WHEN ended_at - lag(ended_at) OVER (PARTITION BY listener_id ORDER BY ended_at)
                         <= INTERVAL 30 MINUTE
                    THEN NULL ELSE ended_at END AS opened_at
        FROM timed
    )
),
plays_since_release AS NOT MATERIALIZED (
    SELECT timed.*, CAST(play_day - release_date AS INT) AS day_no,
           CAST(floor((play_day - release_date) / 7) AS INT) AS week_no
    FROM timed
    JOIN (SELECT artist_name, album_name, min(release_date) AS release_date FROM albums GROUP BY ALL)
        USING (artist_name, album_name)
    WHERE release_date IS NOT NULL
),
current_facts AS NOT MATERIALIZED (
    SELECT *
    FROM (
        SELECT *, bool_and(is_new) OVER (PARTITION BY play_id) AS is_unheard_of
        FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY received_at DESC, is_new DESC) = 1
    )
    WHERE end_time <> 'end_time' AND played_ms > 30000 AND end_year IS NOT NULL
),
export_fields AS NOT MATERIALIZED (
    SELECT *, 'quoted' AS dialect,
           [CASE WHEN field LIKE '"%'
                 THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_extract(field, '^"(?:[^"]|"")*"?(.*)', 1)
                 ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
           ] AS fields
    FROM export_lines
    UNION ALL
    SELECT *, 'plain', string_split(line_text, ',') FROM export_lines
),
export_records AS NOT MATERIALIZED (
    SELECT file_id, line_text, dialect,
           texts[1] AS end_time, try_cast(numbers[2] AS INT) AS end_year,
           try_cast(numbers[3] AS INT) AS end_month, try_cast(numbers[4] AS INT) AS end_date,
           texts[5] AS end_day, try_cast(numbers[6] AS INT) AS end_hour_utc,
           try_cast(numbers[7] AS INT) AS end_hour_pst, texts[8] AS artist_name,
           texts[9] AS track_name, texts[10] AS album_name,
           try_cast(numbers[11] AS INT) AS release_year, texts[12] AS release_country,
           texts[13] AS album_type, try_cast(numbers[14] AS BIGINT) AS played_ms,
           texts[15] AS played_min, texts[16] AS played_h,
           CAST(3 * length(texts[9]) % 60 + 80 AS INT) AS bpm
    FROM (
        SELECT *, [nullif(field, '') FOR field IN fields] AS texts,
               [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN field END
                FOR field IN fields] AS numbers
        FROM export_fields
    )
),
export_listens AS NOT MATERIALIZED (
    SELECT * EXCLUDE (file_id, line_text)
    FROM export_records
    WHERE end_time <> 'end_time' AND played_ms > 30000
)
