SELECT * FROM bronze_plays
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY received_at, played_at, track_id, track_name, artist_name, album_name NULLS FIRST,
        duration_ms NULLS FIRST, release_date NULLS FIRST, latitude NULLS FIRST,
        longitude NULLS FIRST, source NULLS FIRST
) = 1
