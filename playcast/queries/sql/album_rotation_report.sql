-- uses: mart_new_album_rotation
SELECT
    row_number() OVER (
        ORDER BY days_until_first_play, artist_name, album_name NULLS FIRST, release_date
    ) AS position,
    artist_name,
    album_name,
    release_date,
    artist_name || ' — ' || album_name AS label,
    days_until_first_play,
    days_until_first_play || 'd' AS days_label,
    total_plays,
    total_minutes
FROM mart_new_album_rotation
