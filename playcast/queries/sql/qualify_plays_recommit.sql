-- uses: track_runs
WITH RECURSIVE numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT playing)
            OVER (PARTITION BY device_id, start_seq ORDER BY observed_at, seq) AS pauses
    FROM run_steps
),
stretches AS (
    SELECT
        device_id,
        start_seq,
        row_number() OVER (PARTITION BY device_id, start_seq ORDER BY pauses) AS turn,
        min(epoch_us(observed_at)) AS start_us,
        sum(gap_us) AS length_us,
        list([epoch_us(observed_at), epoch_us(observed_at) + gap_us]) FILTER (NOT song) AS breaks
    FROM numbered
    WHERE playing
    GROUP BY device_id, start_seq, pauses
),
walk AS (
    SELECT
        device_id, start_seq, 0::BIGINT AS turn,
        greatest(duration_ms, 0)::HUGEINT * 750 AS required_us,
        0::HUGEINT AS deadline_us, false AS commits, 0::HUGEINT AS bank_us
    FROM track_runs
    UNION ALL
    SELECT
        device_id, start_seq, turn, required_us, due_us,
        due_us <= start_us + length_us
            AND coalesce(len([b FOR b IN breaks IF b[1] < due_us AND due_us <= b[2]]), 0) = 0
            AS met,
        length_us + if(met, 0, bank_us)
    FROM (
        SELECT s.*, required_us, bank_us, start_us + greatest(required_us - bank_us, 0) AS due_us
        FROM walk w
        JOIN stretches s
            ON s.device_id = w.device_id AND s.start_seq = w.start_seq AND s.turn = w.turn + 1
    )
)
SELECT
    device_id,
    start_seq,
    row_number() OVER (PARTITION BY device_id, start_seq ORDER BY turn) AS commit_no,
    track_id,
    started_at,
    make_timestamptz(deadline_us::BIGINT) AS committed_at
FROM walk JOIN track_runs USING (device_id, start_seq)
WHERE commits
