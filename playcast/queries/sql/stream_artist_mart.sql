-- uses: mart_plays_by_artist
SELECT * FROM mart_plays_by_artist
