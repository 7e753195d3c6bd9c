-- For each cell and day that gets a reply within three attempts, whether that reply is usable.
SELECT
    lat_bucket,
    lon_bucket,
    date,
    coalesce(
        len(h.time) >= len(h.temperature_2m)
        AND len(h.apparent_temperature) >= len(h.temperature_2m)
        AND len(h.precipitation) >= len(h.temperature_2m)
        AND len(h.weather_code) >= len(h.temperature_2m)
        AND len(h.wind_speed_10m) >= len(h.temperature_2m),
        false
    ) AS usable
FROM (
    SELECT *, request_date AS date, hourly AS h
    FROM weather_responses
    QUALIFY row_number() OVER (
        PARTITION BY lat_bucket, lon_bucket, request_date ORDER BY fetched_at, response_id
    ) <= 3
)
WHERE NOT timed_out
QUALIFY row_number() OVER (
    PARTITION BY lat_bucket, lon_bucket, date ORDER BY fetched_at, response_id
) = 1
