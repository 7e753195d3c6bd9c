-- uses: dated_plays
WITH places AS (
    SELECT
        week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist_name) AS position,
        artist_name,
        count(*) AS play_count
    FROM (SELECT date_trunc('week', play_date)::DATE AS week_start, artist_name FROM dated_plays)
    GROUP BY week_start, artist_name
)
SELECT this.*, earlier.position AS previous_position
FROM places this
LEFT JOIN places earlier
    ON earlier.artist_name = this.artist_name AND earlier.week_start = this.week_start - 7
WHERE this.position <= 15
