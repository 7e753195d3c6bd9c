-- uses: scan_raw_zone
SELECT * FROM scan_raw_zone
