-- uses: dated_plays
SELECT
    *,
    (sum(play_count) OVER (album ORDER BY week_no))::BIGINT AS cumulative_plays,
    sum(play_count) OVER (album ORDER BY week_no) / sum(play_count) OVER album AS cumulative_share
FROM (
    SELECT
        artist_name, album_name, release_date,
        floor((play_date - release_date) / 7)::BIGINT AS week_no,
        count(*) AS play_count
    FROM dated_plays
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
WINDOW album AS (PARTITION BY artist_name, album_name, release_date)
