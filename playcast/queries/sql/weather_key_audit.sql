-- uses: hourly_plays
SELECT
    lat_bucket,
    lon_bucket,
    date,
    sum(copies)::BIGINT AS row_count,
    24 - count(*) FILTER (hour BETWEEN 0 AND 23) AS missing_hours,
    count(*) FILTER (copies > 1) AS repeated_hours,
    count(*) FILTER (versions > 1) AS conflicting_hours,
    sum((copies - 1) * coalesce(plays, 0))::BIGINT AS surplus_plays
FROM (
    SELECT lat_bucket, lon_bucket, date, hour, count(*) AS copies, count(DISTINCT w) AS versions
    FROM bronze_weather w
    GROUP BY ALL
)
LEFT JOIN hourly_plays USING (lat_bucket, lon_bucket, date, hour)
GROUP BY 1, 2, 3
HAVING list(hour ORDER BY hour) <> range(24) OR max(copies) > 1
