-- uses: plays_enriched
SELECT
    weather_category,
    time_of_day,
    row_number() OVER (
        PARTITION BY weather_category, time_of_day ORDER BY count(*) DESC, track_id
    ) AS position,
    track_id,
    min(track_name) AS track_name,
    min(artist_name) AS artist_name,
    count(*) AS play_count
FROM plays_enriched
WHERE weather_category IS NOT NULL
GROUP BY weather_category, time_of_day, track_id
QUALIFY position <= 10
