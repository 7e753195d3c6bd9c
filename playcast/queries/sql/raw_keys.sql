SELECT
    request_id,
    folder || strftime(arrival, '/min=%M') || file_name AS raw_key,
    folder || file_name AS hour_key,
    count(*) OVER (PARTITION BY folder, file_name) AS sharing
FROM (
    SELECT
        request_id,
        received_at AT TIME ZONE 'UTC' AS arrival,
        strftime(arrival, 'bronze/plays/dt=%Y-%m-%d/') || source || strftime(arrival, '/hr=%H')
            AS folder,
        strftime(arrival, '/plays_%Y%m%dT%H%M%SZ.json') AS file_name
    FROM play_requests
)
