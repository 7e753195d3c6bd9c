-- uses: ingest_requests, provider_hours
WITH bronze_plays AS (FROM ingest_requests), bronze_weather AS (FROM provider_hours)
SELECT * FROM ({{mart_plays_by_weather}})
