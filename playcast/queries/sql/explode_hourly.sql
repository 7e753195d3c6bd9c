SELECT
    response_id,
    lat_bucket,
    lon_bucket,
    request_date AS date,
    i - 1 AS hour,
    hourly.time[i] AS time,
    if(isnan(hourly.temperature_2m[i]), NULL, hourly.temperature_2m[i]) AS temperature_f,
    if(isnan(hourly.apparent_temperature[i]), NULL, hourly.apparent_temperature[i])
        AS apparent_temp_f,
    if(isnan(hourly.precipitation[i]), NULL, hourly.precipitation[i]) AS precipitation_in,
    hourly.weather_code[i] AS weather_code,
    if(isnan(hourly.wind_speed_10m[i]), NULL, hourly.wind_speed_10m[i]) AS wind_speed_mph
FROM (
    SELECT *, len(hourly.temperature_2m) AS n, generate_subscripts(hourly.temperature_2m, 1) AS i
    FROM weather_responses
)
WHERE NOT timed_out
    AND len(hourly.time) >= n
    AND len(hourly.apparent_temperature) >= n
    AND len(hourly.precipitation) >= n
    AND len(hourly.weather_code) >= n
    AND len(hourly.wind_speed_10m) >= n
