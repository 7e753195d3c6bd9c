-- uses: caught_up_raw_plays, provider_hours
SELECT * FROM bronze_weather
UNION ALL
SELECT * FROM provider_hours
SEMI JOIN caught_up_raw_plays USING (lat_bucket, lon_bucket, date)
ANTI JOIN bronze_weather USING (lat_bucket, lon_bucket, date, hour)
