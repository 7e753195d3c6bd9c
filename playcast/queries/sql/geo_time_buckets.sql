-- uses: gridded_raw_plays
SELECT DISTINCT dt, lat_bucket, lon_bucket, format('{}T{:02d}:00:00Z', date, hour) AS time_bucket
FROM gridded_raw_plays
WHERE located
