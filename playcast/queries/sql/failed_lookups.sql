-- uses: gridded_raw_plays, provider_hours
WITH replies AS (
    SELECT
        lat_bucket,
        lon_bucket,
        request_date AS date,
        [r FOR r IN list(w ORDER BY fetched_at, response_id)[:3] IF NOT r.timed_out] AS in_time
    FROM weather_responses w
    GROUP BY 1, 2, 3
)
SELECT DISTINCT
    lat_bucket,
    lon_bucket,
    date,
    CASE
        WHEN in_time IS NULL THEN 'no response'
        WHEN len(in_time) = 0 THEN 'timed out'
        WHEN h IS NULL THEN 'no hourly data'
        WHEN len(h.time) + len(h.temperature_2m) + len(h.apparent_temperature)
            + len(h.precipitation) + len(h.weather_code) + len(h.wind_speed_10m) IS NULL
            THEN 'missing list'
        WHEN len(h.temperature_2m) > 0 THEN 'short list'
    END AS reason
FROM gridded_raw_plays
ANTI JOIN provider_hours USING (lat_bucket, lon_bucket, date)
LEFT JOIN (SELECT *, in_time[1].hourly AS h FROM replies) USING (lat_bucket, lon_bucket, date)
WHERE located AND reason IS NOT NULL
