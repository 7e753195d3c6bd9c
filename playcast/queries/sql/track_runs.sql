-- uses: run_steps
SELECT
    device_id,
    start_seq,
    max(track_id) FILTER (starts) AS track_id,
    max(artist_name) FILTER (starts) AS artist_name,
    max(duration_ms) FILTER (starts) AS duration_ms,
    min(observed_at) AS started_at,
    last(next_at ORDER BY observed_at, seq) AS ended_at,
    (sum(gap_us) // 1000)::BIGINT AS listened_ms
FROM run_steps
GROUP BY ALL
