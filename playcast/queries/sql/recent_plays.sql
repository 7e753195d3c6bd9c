-- uses: plays_enriched
SELECT
    row_number() OVER (
        ORDER BY played_at DESC, id, temperature_f NULLS FIRST, weather_description NULLS FIRST
    ) AS position,
    strftime(played_at AT TIME ZONE 'America/New_York', '%b %d, %Y %H:%M') AS played_at_local,
    track_name, artist_name, album_name, temperature_f, weather_description, time_of_day
FROM plays_enriched
QUALIFY position <= 20
