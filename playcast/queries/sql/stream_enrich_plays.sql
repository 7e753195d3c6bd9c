-- uses: stream_dedup
WITH bronze_plays AS (FROM stream_dedup)
SELECT * FROM ({{plays_enriched}})
