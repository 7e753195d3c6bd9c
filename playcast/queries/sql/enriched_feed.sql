-- uses: plays_enriched
SELECT
    played_at, track_name, artist_name, album_name, duration_ms, temperature_f,
    weather_description, time_of_day, day_of_week, days_since_release, latitude, longitude
FROM plays_enriched
