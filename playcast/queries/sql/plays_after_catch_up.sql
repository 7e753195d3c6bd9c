-- uses: caught_up_raw_plays
SELECT * FROM bronze_plays
WHERE (received_at AT TIME ZONE 'UTC')::DATE NOT IN (SELECT dt FROM caught_up_raw_plays)
UNION ALL
SELECT * EXCLUDE (path, position, dt, lat_bucket, lon_bucket, located, date, hour)
FROM caught_up_raw_plays
