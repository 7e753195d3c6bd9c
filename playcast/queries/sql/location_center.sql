-- uses: mart_plays_by_location
SELECT avg(lat_bucket) AS center_lat, avg(lon_bucket) AS center_lon, count(*) AS cells
FROM mart_plays_by_location
