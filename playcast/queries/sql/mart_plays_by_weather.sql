-- uses: plays_enriched
SELECT
    weather_category,
    weather_description,
    weather_severity,
    round(temperature_f, -1) + 0.0 AS temp_bucket_f,
    count(*) AS play_count,
    sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 300) // 600) / 100 AS minutes_listened,
    count(DISTINCT artist_name) AS unique_artists
FROM plays_enriched
WHERE weather_category IS NOT NULL
GROUP BY ALL
