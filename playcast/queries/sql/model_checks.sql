SELECT model, unnest(string_split(names, ' ')) AS column_name, check_name
FROM (VALUES
    ('stg_plays', 'id track_id track_name artist_name played_at source', 'not_null'),
    ('stg_plays', 'id', 'unique'),
    ('stg_plays', 'source', 'accepted_values'),
    ('stg_weather', 'lat_bucket lon_bucket hour weather_date', 'not_null'),
    ('plays_enriched', 'id track_name artist_name played_at', 'not_null'),
    ('plays_enriched', 'id', 'unique'),
    ('mart_plays_by_artist', 'artist_name', 'not_null'),
    ('mart_plays_by_artist', 'artist_name', 'unique'),
    ('mart_plays_by_location', 'lat_bucket lon_bucket', 'not_null'),
    ('mart_plays_by_weather', 'weather_category', 'not_null'),
    ('mart_new_album_rotation', 'artist_name album_name', 'not_null')
) listed (model, names, check_name)
