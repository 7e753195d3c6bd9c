-- uses: mart_plays_by_artist, mart_plays_by_weather
-- uses: mart_plays_by_location, mart_new_album_rotation
SELECT
    mart,
    row_number() OVER (
        PARTITION BY mart
        ORDER BY play_count DESC, artist_name, album_name NULLS FIRST, release_date,
            weather_category, weather_description, weather_severity, temp_bucket_f NULLS FIRST,
            lat_bucket, lon_bucket NULLS FIRST
    ) AS position,
    play_count, artist_name, album_name, release_date, weather_category, weather_description,
    weather_severity, temp_bucket_f, lat_bucket, lon_bucket
FROM (
    SELECT 'mart_plays_by_artist' AS mart, total_plays AS play_count, * FROM mart_plays_by_artist
    UNION ALL BY NAME
    SELECT 'mart_plays_by_weather' AS mart, * FROM mart_plays_by_weather
    UNION ALL BY NAME
    SELECT 'mart_plays_by_location' AS mart, * FROM mart_plays_by_location
    UNION ALL BY NAME
    SELECT 'mart_new_album_rotation' AS mart, total_plays AS play_count, *
    FROM mart_new_album_rotation
)
