-- uses: timely_events, capture_plays
SELECT
    device_id, start_seq, track_id, artist_name, played_at, committed_at, latitude, longitude,
    merge_action
FROM (
    SELECT
        a.*,
        CASE
            WHEN b.id IS NULL THEN 'inserted'
            WHEN (a.committed_at, a.latitude, a.longitude)
                IS DISTINCT FROM (b.committed_at, b.latitude, b.longitude) THEN 'updated'
            ELSE 'kept'
        END AS merge_action
    FROM capture_plays a
    LEFT JOIN timely_events b ON a.id = b.id
    UNION ALL
    SELECT *, 'deleted' FROM timely_events ANTI JOIN capture_plays USING (id)
)
