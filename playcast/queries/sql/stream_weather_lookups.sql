SELECT
    round(latitude::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS lat_bucket,
    round(longitude::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS lon_bucket,
    (played_at AT TIME ZONE 'UTC')::DATE AS play_date,
    min(received_at) AS requested_at
FROM bronze_plays
WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL
