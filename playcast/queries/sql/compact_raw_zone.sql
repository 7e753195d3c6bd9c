-- uses: scan_raw_zone
SELECT
    (received_at AT TIME ZONE 'UTC')::DATE AS dt,
    source,
    count(DISTINCT path) AS source_files,
    count(*) AS play_count,
    count(DISTINCT id) AS distinct_ids,
    sum(duration_ms)::BIGINT AS total_duration_ms,
    min(played_at) AS first_played,
    max(played_at) AS last_played
FROM scan_raw_zone
GROUP BY ALL
