-- uses: provider_hours, gridded_raw_plays
SELECT * FROM provider_hours SEMI JOIN gridded_raw_plays USING (lat_bucket, lon_bucket, date)
