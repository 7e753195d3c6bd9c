-- uses: scan_raw_zone
SELECT
    (received_at AT TIME ZONE 'UTC')::DATE AS dt,
    source,
    count(*) - count(path) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT id) AS distinct_ids
FROM (FROM scan_raw_zone UNION ALL BY NAME FROM bronze_plays)
GROUP BY ALL
