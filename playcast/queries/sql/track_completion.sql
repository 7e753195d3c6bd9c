-- uses: qualify_plays
SELECT
    r.track_id,
    count(*) AS runs,
    count(DISTINCT device_id) AS devices,
    count(committed_at) AS plays,
    count(committed_at) / count(*) AS completion_rate,
    sum(listened_ms)::BIGINT AS listened_ms,
    coalesce(sum(duration_ms) FILTER (committed_at IS NOT NULL), 0)::BIGINT AS credited_ms
FROM track_runs r LEFT JOIN qualify_plays USING (device_id, start_seq)
GROUP BY ALL
