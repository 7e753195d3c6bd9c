-- uses: mart_plays_by_artist
WITH totals AS (
    SELECT
        coalesce(sum(total_plays), 0)::BIGINT AS plays,
        coalesce(sum(round(total_minutes * 100)::BIGINT), 0) AS hundredths,
        count(*) AS artists
    FROM mart_plays_by_artist
)
SELECT
    plays AS total_plays,
    round_even(hundredths / 10, 0) / 10 AS total_minutes,
    format('{:,}', round_even(total_minutes, 0)::BIGINT) AS minutes_label,
    artists AS total_artists,
    (SELECT count(DISTINCT track_name) FROM plays_enriched) AS total_tracks
FROM totals
