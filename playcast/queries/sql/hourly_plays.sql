-- uses: dated_plays
SELECT lat_bucket, lon_bucket, play_date AS date, hour, count(*) AS plays
FROM dated_plays
GROUP BY ALL
