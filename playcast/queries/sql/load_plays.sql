-- uses: scan_raw_zone
SELECT * FROM bronze_plays
WHERE (received_at AT TIME ZONE 'UTC')::DATE NOT IN (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE FROM scan_raw_zone
)
UNION ALL
SELECT * EXCLUDE (path, position) FROM scan_raw_zone
