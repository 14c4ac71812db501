SELECT listener_id, first_end, max(ended_at) AS last_end, count(*) AS play_count,
       CAST(sum(played_ms) AS BIGINT) AS total_played_ms, count(DISTINCT track_name) AS title_count
FROM session_plays
GROUP BY ALL
