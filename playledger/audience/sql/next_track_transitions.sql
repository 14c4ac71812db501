WITH steps AS (
    SELECT artist_name, track_name, lead(artist_name) OVER history AS next_artist,
           lead(track_name) OVER history AS next_track,
           lead(ended_at) OVER history - ended_at AS pause
    FROM timed
    WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
    WINDOW history AS (PARTITION BY listener_id ORDER BY ended_at, play_id, received_at)
)
SELECT artist_name, track_name,
       CAST(row_number() OVER (track ORDER BY transition_count DESC, next_artist, next_track)
            AS INT) AS next_rank,
       next_artist, next_track, transition_count,
       100 * transition_count / sum(transition_count) OVER track AS transition_pct
FROM (
    SELECT * EXCLUDE (pause), count(*) AS transition_count
    FROM steps
    WHERE pause <= INTERVAL 30 MINUTE AND (artist_name <> next_artist OR track_name <> next_track)
    GROUP BY ALL
)
WINDOW track AS (PARTITION BY artist_name, track_name)
QUALIFY next_rank <= 5
