-- uses: model_checks, stg_weather, mart_plays_by_artist, mart_plays_by_weather
-- uses: mart_plays_by_location, mart_new_album_rotation
WITH model_rows AS (
    SELECT 'stg_plays' AS model, to_json(m) AS fields FROM stg_plays m
    UNION ALL SELECT 'stg_weather', to_json(m) FROM stg_weather m
    UNION ALL SELECT 'plays_enriched', to_json(m) FROM plays_enriched m
    UNION ALL SELECT 'mart_plays_by_artist', to_json(m) FROM mart_plays_by_artist m
    UNION ALL SELECT 'mart_plays_by_weather', to_json(m) FROM mart_plays_by_weather m
    UNION ALL SELECT 'mart_plays_by_location', to_json(m) FROM mart_plays_by_location m
    UNION ALL SELECT 'mart_new_album_rotation', to_json(m) FROM mart_new_album_rotation m
)
SELECT *
FROM (
    SELECT
        model, column_name, check_name, fields ->> column_name AS bad_value, count(*) AS row_count
    FROM model_rows JOIN model_checks USING (model)
    GROUP BY ALL
)
WHERE CASE check_name
    WHEN 'not_null' THEN bad_value IS NULL
    WHEN 'unique' THEN bad_value IS NOT NULL AND row_count > 1
    ELSE bad_value NOT IN ('ios', 'lastfm')
END
