-- uses: stg_plays, scan_raw_zone
WITH all_records AS (
    FROM bronze_plays UNION ALL SELECT * EXCLUDE (path, position) FROM scan_raw_zone
),
merged AS (WITH bronze_plays AS (FROM all_records) SELECT * FROM ({{stg_plays}}))
SELECT
    m.*,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN s IS DISTINCT FROM m THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM merged m LEFT JOIN stg_plays s ON s.id = m.id
