-- uses: filter_gps_accuracy
SELECT * FROM filter_gps_accuracy QUALIFY seq = max(seq) OVER (PARTITION BY device_id, fixed_at)
