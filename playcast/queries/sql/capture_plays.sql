-- uses: qualify_plays, device_locations
SELECT DISTINCT
    q.device_id,
    start_seq,
    committed_at,
    sha256(q.device_id || '/' || start_seq) AS id,
    o.track_id,
    track_name,
    o.artist_name,
    coalesce(album_name, '') AS album_name,
    coalesce(duration_ms, 0) AS duration_ms,
    date_trunc('second', started_at) AS played_at,
    release_date,
    latitude,
    longitude
FROM qualify_plays q
JOIN player_observations o ON o.device_id = q.device_id AND o.seq = start_seq
ASOF LEFT JOIN device_locations l ON q.device_id = l.device_id AND committed_at >= fixed_at
