-- uses: stg_plays
WITH RECURSIVE cells AS (
    SELECT
        lat_bucket, lon_bucket, count(*) AS play_count,
        round(lat_bucket * 10) AS y, round(lon_bucket * 10) AS x
    FROM stg_plays
    WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL
    GROUP BY 1, 2
),
reachable AS (
    SELECT y, x, [lat_bucket, lon_bucket] AS origin FROM cells
    UNION
    SELECT c.y, c.x, origin
    FROM reachable r JOIN cells c ON abs(c.y - r.y) <= 1 AND abs(c.x - r.x) <= 1
)
SELECT
    lat_bucket,
    lon_bucket,
    play_count,
    region[1] AS region_lat,
    region[2] AS region_lon,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(play_count) OVER (PARTITION BY region))::BIGINT AS region_plays
FROM cells JOIN (SELECT y, x, min(origin) AS region FROM reachable GROUP BY ALL) USING (y, x)
