-- uses: stg_plays
SELECT *, (played_at AT TIME ZONE 'UTC')::DATE AS play_date FROM stg_plays
