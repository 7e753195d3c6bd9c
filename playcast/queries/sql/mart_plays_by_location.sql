-- uses: measured_plays
SELECT
    lat_bucket,
    lon_bucket,
    count(*) AS play_count,
    sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 300) // 600) / 100 AS minutes_listened,
    count(DISTINCT artist_name) AS unique_artists,
    first(artist_name ORDER BY same_artist DESC, artist_name) AS top_artist,
    sign(sum(micro_f)) * ((abs(sum(micro_f)) // count(micro_f) + 50000) // 100000) / 10
        AS avg_temp_f
FROM (
    SELECT *, count(*) OVER (PARTITION BY lat_bucket, lon_bucket, artist_name) AS same_artist
    FROM measured_plays
    WHERE lat_bucket IS NOT NULL
)
GROUP BY ALL
