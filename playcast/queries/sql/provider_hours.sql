-- uses: explode_hourly
-- The hours that a lookup of any cell and day would give.
SELECT * EXCLUDE (response_id)
FROM explode_hourly
WHERE response_id IN (
    SELECT arg_min(response_id, attempt)
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY lat_bucket, lon_bucket, request_date ORDER BY fetched_at, response_id
            ) AS attempt
        FROM weather_responses
    )
    WHERE attempt <= 3 AND NOT timed_out
    GROUP BY lat_bucket, lon_bucket, request_date
)
