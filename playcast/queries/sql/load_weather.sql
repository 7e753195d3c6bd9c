-- uses: raw_weather_records
SELECT * FROM bronze_weather
UNION ALL
SELECT * EXCLUDE (path, position, reason)
FROM raw_weather_records ANTI JOIN bronze_weather USING (lat_bucket, lon_bucket, date, hour)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY lat_bucket, lon_bucket, date, hour ORDER BY path, position
) = 1
