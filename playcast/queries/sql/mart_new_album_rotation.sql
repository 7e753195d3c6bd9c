-- uses: plays_enriched
SELECT
    artist_name,
    album_name,
    release_date,
    min(play_date) - release_date AS days_until_first_play,
    count(*) AS total_plays,
    sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 300) // 600) / 100 AS total_minutes,
    max(play_date) - release_date AS days_in_rotation
FROM plays_enriched
WHERE release_date IS NOT NULL
GROUP BY 1, 2, 3
