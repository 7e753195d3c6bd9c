-- uses: explode_hourly
SELECT *, NULL::BIGINT AS response_id
FROM bronze_weather ANTI JOIN explode_hourly USING (lat_bucket, lon_bucket, date, hour)
UNION ALL BY NAME
SELECT h.*
FROM explode_hourly h JOIN weather_responses r USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY h.lat_bucket, h.lon_bucket, date, hour ORDER BY fetched_at DESC, response_id DESC
) = 1
