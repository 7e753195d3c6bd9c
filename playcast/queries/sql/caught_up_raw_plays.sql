-- uses: gridded_raw_plays, day_outcomes
SELECT * FROM gridded_raw_plays WHERE dt IN (SELECT dt FROM day_outcomes WHERE outcome = 'loaded')
