-- uses: plays_after_first_day, weather_after_first_day
WITH bronze_plays AS (FROM plays_after_first_day), bronze_weather AS (FROM weather_after_first_day)
SELECT * FROM ({{mart_plays_by_artist}})
