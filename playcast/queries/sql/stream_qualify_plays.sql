-- uses: qualify_plays
SELECT * FROM qualify_plays
