-- uses: plays_enriched
SELECT weather_category, count(*) AS play_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM plays_enriched
WHERE weather_category IS NOT NULL
GROUP BY 1
