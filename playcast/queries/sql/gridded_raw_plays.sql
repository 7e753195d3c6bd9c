-- uses: scan_raw_zone
SELECT
    *,
    (received_at AT TIME ZONE 'UTC')::DATE AS dt,
    round(try_cast(latitude::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE AS lat_bucket,
    round(try_cast(longitude::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE AS lon_bucket,
    lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL AS located,
    (played_at AT TIME ZONE 'UTC')::DATE AS date,
    hour(played_at AT TIME ZONE 'UTC') AS hour
FROM scan_raw_zone
