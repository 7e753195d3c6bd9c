-- uses: gridded_raw_plays
SELECT
    lat_bucket,
    lon_bucket,
    date AS play_date,
    count(*) AS play_count,
    count(DISTINCT hour) AS hours_needed,
    count(DISTINCT hour) FILTER (is_stored IS NULL) AS hours_missing,
    bool_or(is_stored IS NULL) AS needs_lookup
FROM gridded_raw_plays
LEFT JOIN (
    SELECT DISTINCT lat_bucket, lon_bucket, date, hour, true AS is_stored FROM bronze_weather
)
    USING (lat_bucket, lon_bucket, date, hour)
WHERE located
GROUP BY ALL
