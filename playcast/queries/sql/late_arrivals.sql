-- uses: gridded_raw_plays, provider_hours
WITH winners AS (
    SELECT * FROM gridded_raw_plays
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY played_at, track_id, track_name, artist_name, album_name NULLS FIRST,
            duration_ms NULLS FIRST, release_date NULLS FIRST, latitude NULLS FIRST,
            longitude NULLS FIRST, source, received_at
    ) = 1
),
weather AS (
    SELECT *, 'stored' AS origin FROM bronze_weather
    UNION ALL
    SELECT *, 'fetched'
    FROM provider_hours ANTI JOIN bronze_weather USING (lat_bucket, lon_bucket, date)
)
SELECT
    id,
    dt,
    date AS play_date,
    dt - date AS days_late,
    lat_bucket,
    lon_bucket,
    if(isnan(temperature_f), NULL, temperature_f) AS temperature_f,
    category AS weather_category,
    coalesce(origin, 'none') AS weather_origin
FROM winners
LEFT JOIN weather USING (lat_bucket, lon_bucket, date, hour)
LEFT JOIN weather_codes USING (weather_code)
WHERE dt > date
