-- uses: checked_requests
SELECT dt, source, field, count(*) AS requests, min(request_id) AS example_request_id
FROM (
    SELECT
        (received_at AT TIME ZONE 'UTC')::DATE AS dt,
        source,
        unnest(string_split(bad_fields, ',')) AS field,
        request_id
    FROM checked_requests
    WHERE bad_fields <> ''
)
GROUP BY dt, source, field
