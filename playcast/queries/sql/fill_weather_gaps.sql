-- uses: dated_plays, provider_hours, decisive_replies
WITH gaps AS (
    SELECT * FROM (SELECT lat_bucket, lon_bucket, play_date AS date, hour FROM dated_plays)
    ANTI JOIN bronze_weather USING (lat_bucket, lon_bucket, date, hour)
    WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL
),
added AS (
    SELECT lat_bucket, lon_bucket, date, list(hour) AS hours
    FROM provider_hours ANTI JOIN bronze_weather USING (lat_bucket, lon_bucket, date, hour)
    GROUP BY ALL
)
SELECT
    lat_bucket,
    lon_bucket,
    date AS play_date,
    NOT coalesce(bool_or(usable), false) AS failed,
    coalesce(max(len(hours)), 0) AS hours_added,
    count(*) AS gaps_before,
    count(*) FILTER (hours IS NULL OR NOT list_contains(hours, hour)) AS gaps_after
FROM gaps
LEFT JOIN added USING (lat_bucket, lon_bucket, date)
LEFT JOIN decisive_replies USING (lat_bucket, lon_bucket, date)
GROUP BY 1, 2, 3
