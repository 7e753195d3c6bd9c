-- uses: stg_plays
SELECT
    track_id, played_at, source, lat_bucket, lon_bucket, count(*) AS id_count, min(id) AS first_id
FROM stg_plays
GROUP BY ALL
HAVING count(*) > 1
