SELECT play_id, listener_id, end_time, end_year AS year, end_month AS month, track_name,
       release_country, played_ms, received_at,
       CASE WHEN is_unheard_of THEN 'new' WHEN is_new THEN 'replaced' ELSE 'base' END AS origin
FROM current_facts
