-- uses: dated_plays
WITH best_match AS (
    SELECT
        p.id,
        p.play_date,
        max(CASE
            WHEN p.lat_bucket IS NULL OR p.lon_bucket IS NULL THEN 0
            WHEN w.date IS NULL THEN 1
            WHEN w.hour <> p.hour THEN 2
            WHEN c.category IS NULL THEN 3
            ELSE 4
        END) AS reached
    FROM dated_plays p
    LEFT JOIN bronze_weather w
        ON w.lat_bucket = p.lat_bucket AND w.lon_bucket = p.lon_bucket AND w.date = p.play_date
    LEFT JOIN weather_codes c ON c.weather_code = w.weather_code
    GROUP BY ALL
)
SELECT
    play_date,
    count(*) AS play_count,
    count(*) FILTER (reached = 0) AS no_location,
    count(*) FILTER (reached = 1) AS no_weather_day,
    count(*) FILTER (reached = 2) AS no_weather_hour,
    count(*) FILTER (reached = 3) AS no_category,
    count(*) FILTER (reached = 4) AS covered
FROM best_match
GROUP BY ALL
