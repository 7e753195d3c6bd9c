-- uses: scan_raw_zone
SELECT
    (received_at AT TIME ZONE 'UTC')::DATE AS dt,
    source,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    min(played_at) AS first_played,
    max(played_at) AS last_played
FROM (FROM scan_raw_zone UNION ALL BY NAME FROM bronze_plays WHERE NOT EXISTS (FROM scan_raw_zone))
GROUP BY ALL
