-- uses: capture_plays
SELECT
    *,
    CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN [
        round(latitude::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE,
        round(longitude::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
    ] END AS cell
FROM capture_plays
