-- uses: track_runs
WITH progress AS (
    SELECT
        r.*,
        s.observed_at,
        s.gap_us,
        s.playing AND s.song AS counting,
        greatest(r.duration_ms, 0)::HUGEINT * 750 AS required_us,
        required_us + s.gap_us
            - sum(s.gap_us) OVER (PARTITION BY device_id, start_seq ORDER BY s.observed_at, s.seq)
            AS owed_us
    FROM track_runs r JOIN run_steps s USING (device_id, start_seq)
)
SELECT
    device_id, start_seq, track_id, artist_name, started_at,
    min(observed_at + to_microseconds(greatest(owed_us, 0)::BIGINT)) AS committed_at
FROM progress
WHERE counting AND (required_us = 0 OR owed_us BETWEEN 1 AND gap_us)
GROUP BY ALL
