SELECT
    id,
    count(*) AS deliveries,
    count(DISTINCT (
        track_id, track_name, artist_name, album_name, duration_ms, played_at, release_date,
        latitude, longitude, source
    )) AS versions,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    min(played_at) AS kept_played_at,
    (epoch_us(max(played_at)) - epoch_us(min(played_at))) // 1000000 AS spread_seconds
FROM bronze_plays
GROUP BY id
HAVING count(*) > 1
