-- uses: checked_requests
SELECT
    request_id,
    j ->> 'id' AS id,
    j ->> 'track_id' AS track_id,
    j ->> 'track_name' AS track_name,
    j ->> 'artist_name' AS artist_name,
    j ->> 'album_name' AS album_name,
    duration_ms, played_at, release_date, latitude, longitude, source, received_at,
    (received_at AT TIME ZONE 'UTC')::DATE AS dt
FROM checked_requests
WHERE bad_fields = ''
