-- uses: raw_play_records
SELECT * EXCLUDE (reason) FROM raw_play_records WHERE reason IS NULL
