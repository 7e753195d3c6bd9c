-- uses: stg_plays
-- Rounding to even differs only for a half that follows an even digit, and then cuts it off.
SELECT
    id, latitude, longitude, lat_bucket, lon_bucket,
    if(abs(lat) % 0.2 = 0.05, trunc(lat, 1)::DOUBLE, lat_bucket) AS even_lat_bucket,
    if(abs(lon) % 0.2 = 0.05, trunc(lon, 1)::DOUBLE, lon_bucket) AS even_lon_bucket
FROM (
    SELECT *, latitude::VARCHAR::DECIMAL(30, 20) AS lat, longitude::VARCHAR::DECIMAL(30, 20) AS lon
    FROM stg_plays
    WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL
)
WHERE even_lat_bucket <> lat_bucket OR even_lon_bucket <> lon_bucket
