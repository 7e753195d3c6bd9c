-- uses: raw_play_records, raw_weather_records
SELECT 'plays' AS dataset, path, position, reason FROM raw_play_records WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather', path, position, reason FROM raw_weather_records WHERE reason IS NOT NULL
