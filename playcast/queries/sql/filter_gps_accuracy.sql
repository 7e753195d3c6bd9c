SELECT DISTINCT *
FROM (SELECT device_id, seq, delivered_at AS fixed_at, unnest(fixes[-1]) FROM gps_deliveries)
WHERE accuracy_m < 500 AND NOT isnan(latitude) AND NOT isnan(longitude)
