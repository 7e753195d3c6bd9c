SELECT
    * EXCLUDE (received_at),
    round(try_cast(latitude::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE AS lat_bucket,
    round(try_cast(longitude::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE AS lon_bucket,
    hour(played_at AT TIME ZONE 'UTC') AS hour
FROM bronze_plays
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY played_at, track_id, track_name, artist_name, album_name NULLS FIRST,
        duration_ms NULLS FIRST, release_date NULLS FIRST, latitude NULLS FIRST,
        longitude NULLS FIRST, source NULLS FIRST
) = 1
