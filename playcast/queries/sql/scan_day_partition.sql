-- uses: scan_raw_zone
SELECT * FROM scan_raw_zone
QUALIFY rank() OVER (ORDER BY (received_at AT TIME ZONE 'UTC')::DATE) = 1
