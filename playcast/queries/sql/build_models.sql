-- uses: stg_weather, mart_plays_by_artist, mart_plays_by_weather
-- uses: mart_plays_by_location, mart_new_album_rotation
SELECT 'stg_plays' AS model, 'silver' AS layer, 'view' AS kind, count(*) AS row_count FROM stg_plays
UNION ALL SELECT 'stg_weather', 'silver', 'view', count(*) FROM stg_weather
UNION ALL SELECT 'plays_enriched', 'silver', 'view', count(*) FROM plays_enriched
UNION ALL SELECT 'mart_plays_by_artist', 'gold', 'table', count(*) FROM mart_plays_by_artist
UNION ALL SELECT 'mart_plays_by_weather', 'gold', 'table', count(*) FROM mart_plays_by_weather
UNION ALL SELECT 'mart_plays_by_location', 'gold', 'table', count(*) FROM mart_plays_by_location
UNION ALL SELECT 'mart_new_album_rotation', 'gold', 'table', count(*) FROM mart_new_album_rotation
