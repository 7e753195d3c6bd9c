-- Each observation inside a run, with the time that it adds to the run.
WITH marked AS (
    SELECT
        *,
        NOT logging_enabled OR item_kind IS NULL AS ends,
        coalesce(NOT ends AND item_kind = 'song' AND track_id IS NOT NULL, false) AS song,
        CASE WHEN ends THEN '' WHEN song THEN '>' || track_id END AS cued
    FROM (SELECT DISTINCT * FROM player_observations)
),
started AS (
    SELECT
        *,
        song AND cued IS DISTINCT FROM lag(cued IGNORE NULLS) OVER device AS starts,
        lead(observed_at) OVER device AS next_at
    FROM marked
    WINDOW device AS (PARTITION BY device_id ORDER BY observed_at, seq)
),
carried AS (
    SELECT
        *,
        last_value(cued IGNORE NULLS) OVER device <> '' AS in_run,
        last_value(CASE WHEN starts THEN seq END IGNORE NULLS) OVER device AS start_seq,
        last_value(CASE
            WHEN song AND status = 'playing' THEN true
            WHEN starts OR (song AND status IN ('paused', 'stopped')) THEN false
        END IGNORE NULLS) OVER device AS playing
    FROM started
    WINDOW device AS (PARTITION BY device_id ORDER BY observed_at, seq)
)
SELECT *, if(playing, coalesce(epoch_us(next_at) - epoch_us(observed_at), 0), 0) AS gap_us
FROM carried
WHERE in_run
