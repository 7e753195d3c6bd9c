-- uses: load_reconciliation
-- What a catch-up does with each day, from the first that is known to the one after the last.
SELECT
    dt,
    CASE
        WHEN NOT needs_load THEN 'kept'
        WHEN dt::VARCHAR IN (
            SELECT regexp_extract(path, '(?s).*dt=(\d{4}-\d\d-\d\d)/', 1) FROM raw_play_files
        ) THEN 'loaded'
        ELSE 'no_files'
    END AS outcome
FROM (
    SELECT unnest(generate_series(min(dt), max(dt) + 1, INTERVAL 1 DAY))::DATE AS dt
    FROM load_reconciliation
)
LEFT JOIN load_reconciliation USING (dt)
