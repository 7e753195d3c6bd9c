-- uses: listener_plays
WITH of_artists AS (
    SELECT
        device_id,
        round_even(sum(hundredths) / 10, 0) / 10 AS total_minutes,
        first(artist_name ORDER BY plays DESC, artist_name) AS top_artist
    FROM (
        SELECT
            device_id, artist_name, count(*) AS plays, (sum(duration_ms) + 300) // 600 AS hundredths
        FROM listener_plays
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    device_id,
    count(*) AS total_plays,
    any_value(total_minutes) AS total_minutes,
    count(DISTINCT artist_name) AS total_artists,
    count(DISTINCT track_name) AS total_tracks,
    any_value(top_artist) AS top_artist,
    first(weather_category ORDER BY same_weather DESC, weather_category) AS top_weather,
    count(DISTINCT (
        weather_category, weather_description, weather_severity, round(temperature_f, -1) + 0.0
    )) FILTER (weather_category IS NOT NULL) AS weather_rows,
    count(DISTINCT (lat_bucket, lon_bucket)) FILTER (lat_bucket IS NOT NULL) AS location_rows,
    count(DISTINCT (artist_name, album_name, release_date)) FILTER (release_date IS NOT NULL)
        AS album_rows
FROM (
    SELECT
        *, count(weather_category) OVER (PARTITION BY device_id, weather_category) AS same_weather
    FROM listener_plays
)
JOIN of_artists USING (device_id)
GROUP BY device_id
