-- uses: qualify_plays_recommit
SELECT * FROM qualify_plays_recommit
