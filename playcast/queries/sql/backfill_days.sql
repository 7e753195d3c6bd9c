-- uses: fetch_weather
WITH bronze_plays AS (FROM scan_raw_zone), bronze_weather AS (FROM fetch_weather)
SELECT * FROM ({{mart_plays_by_location}})
