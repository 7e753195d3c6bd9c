-- uses: plays_enriched
SELECT *, artist_share / overall_share AS lift
FROM (
    SELECT
        artist_name,
        weather_category,
        count(*) AS play_count,
        count(*) / sum(count(*)) OVER (PARTITION BY artist_name) AS artist_share,
        sum(count(*)) OVER (PARTITION BY weather_category) / sum(count(*)) OVER () AS overall_share
    FROM plays_enriched
    WHERE weather_category IS NOT NULL
    GROUP BY 1, 2
)
