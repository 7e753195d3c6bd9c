-- uses: measured_plays
SELECT
    artist_name,
    count(*) AS total_plays,
    count(DISTINCT track_id) AS unique_tracks,
    sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 300) // 600) / 100 AS total_minutes,
    sign(sum(micro_f)) * ((abs(sum(micro_f)) // count(micro_f) + 50000) // 100000) / 10
        AS avg_temp_f,
    first(weather_category ORDER BY same_weather DESC, weather_category NULLS FIRST)
        AS most_common_weather,
    first(time_of_day ORDER BY same_time DESC, time_of_day) AS most_common_time_of_day,
    min(played_at) AS first_played,
    max(played_at) AS last_played
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY artist_name, weather_category) AS same_weather,
        count(*) OVER (PARTITION BY artist_name, time_of_day) AS same_time
    FROM measured_plays
)
GROUP BY ALL
