-- uses: gridded_raw_plays
SELECT * FROM gridded_raw_plays QUALIFY dt = min(dt) OVER ()
