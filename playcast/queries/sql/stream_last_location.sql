-- uses: device_locations
SELECT * FROM device_locations QUALIFY fixed_at = max(fixed_at) OVER (PARTITION BY device_id)
