-- uses: checked_requests
SELECT
    source,
    date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS requests,
    count(*) FILTER (bad_fields = '') AS accepted,
    count(*) FILTER (bad_fields <> '') AS rejected,
    count(*) FILTER (bad_fields = 'payload') AS unreadable,
    count(*) FILTER (
        bad_fields = ''
        AND (played_at AT TIME ZONE 'UTC')::DATE < (received_at AT TIME ZONE 'UTC')::DATE
    ) AS late
FROM checked_requests
GROUP BY ALL
