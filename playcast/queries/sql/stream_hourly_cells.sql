-- uses: stream_dedup
SELECT
    round(latitude::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS lat_bucket,
    round(longitude::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS lon_bucket,
    date_trunc('hour', played_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS play_count,
    sum(duration_ms)::BIGINT AS total_duration_ms
FROM stream_dedup
WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL
