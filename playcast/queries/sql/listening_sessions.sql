-- uses: gridded_events
WITH gaps AS (
    SELECT
        *,
        epoch_us(committed_at) - lag(epoch_us(committed_at))
            OVER (PARTITION BY device_id ORDER BY committed_at, start_seq) AS silence_us
    FROM gridded_events
),
numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (silence_us > 30 * 60 * 1000000)
            OVER (PARTITION BY device_id ORDER BY committed_at, start_seq) AS session_no
    FROM gaps
)
SELECT
    device_id,
    session_no,
    min(played_at) AS started_at,
    max(committed_at) AS ended_at,
    count(*) AS play_count,
    sum(duration_ms)::BIGINT AS total_duration_ms,
    count(DISTINCT artist_name) AS unique_artists,
    count(DISTINCT cell) AS cells
FROM numbered
GROUP BY ALL
