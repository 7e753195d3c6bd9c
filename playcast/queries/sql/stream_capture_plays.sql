-- uses: capture_plays
SELECT * FROM capture_plays
