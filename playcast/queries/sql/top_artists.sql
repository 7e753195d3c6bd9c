-- uses: mart_plays_by_artist
SELECT
    row_number() OVER (ORDER BY total_plays DESC, artist_name) AS position, artist_name, total_plays
FROM mart_plays_by_artist
QUALIFY position <= 15
