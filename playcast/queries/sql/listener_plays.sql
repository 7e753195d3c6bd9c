-- uses: capture_plays, provider_hours
-- The enriched plays of the phones' accepted events, each with its device.
WITH bronze_plays AS (
    SELECT *, 'ios' AS source, committed_at AS received_at
    FROM capture_plays
    WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND duration_ms >= 0
        AND (latitude IS NULL OR (abs(latitude) <= 90 AND abs(longitude) <= 180))
),
bronze_weather AS (FROM provider_hours)
SELECT * FROM ({{plays_enriched}})
