-- uses: scan_raw_zone
WITH landed AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS dt, id FROM scan_raw_zone),
loaded AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS dt, id FROM bronze_plays),
sides AS (
    SELECT dt, 'raw' AS side FROM landed
    UNION ALL SELECT dt, 'stored' FROM loaded
    UNION ALL SELECT dt, 'missing' FROM (FROM landed EXCEPT ALL FROM loaded)
    UNION ALL SELECT dt, 'surplus' FROM (FROM loaded EXCEPT ALL FROM landed)
)
SELECT
    dt,
    count(*) FILTER (side = 'raw') AS raw_plays,
    count(*) FILTER (side = 'stored') AS stored_plays,
    count(*) FILTER (side = 'missing') AS missing,
    count(*) FILTER (side = 'surplus') AS surplus,
    raw_plays > 0 AND missing + surplus > 0 AS needs_load,
    CASE
        WHEN raw_plays = 0 THEN 'no_raw'
        WHEN NOT needs_load THEN 'complete'
        WHEN stored_plays = 0 THEN 'not_loaded'
        ELSE 'differs'
    END AS status
FROM sides
GROUP BY dt
