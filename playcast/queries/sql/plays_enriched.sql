-- uses: dated_plays
SELECT
    p.* EXCLUDE (play_date),
    if(isnan(w.temperature_f), NULL, w.temperature_f) AS temperature_f,
    if(isnan(w.apparent_temp_f), NULL, w.apparent_temp_f) AS apparent_temp_f,
    if(isnan(w.precipitation_in), NULL, w.precipitation_in) AS precipitation_in,
    if(isnan(w.wind_speed_mph), NULL, w.wind_speed_mph) AS wind_speed_mph,
    w.weather_code,
    c.description AS weather_description,
    c.category AS weather_category,
    c.severity AS weather_severity,
    play_date,
    dayofweek(play_date) + 1 AS day_of_week,
    month(play_date) AS month,
    CASE
        WHEN p.hour < 5 OR p.hour > 20 THEN 'night'
        WHEN p.hour < 12 THEN 'morning'
        WHEN p.hour < 17 THEN 'afternoon'
        ELSE 'evening'
    END AS time_of_day,
    play_date - release_date AS days_since_release
FROM dated_plays p
LEFT JOIN bronze_weather w
    ON w.date = p.play_date AND w.hour = p.hour
    AND w.lat_bucket = p.lat_bucket AND w.lon_bucket = p.lon_bucket
LEFT JOIN weather_codes c ON c.weather_code = w.weather_code
