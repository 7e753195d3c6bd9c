-- uses: capture_plays
SELECT
    device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY committed_at DESC, start_seq DESC)
        AS position,
    start_seq, committed_at, played_at, track_name, artist_name,
    round(latitude::VARCHAR::DECIMAL(38, 20), 3)
        || ', ' || round(longitude::VARCHAR::DECIMAL(38, 20), 3) AS location_label
FROM capture_plays
QUALIFY position <= 30
