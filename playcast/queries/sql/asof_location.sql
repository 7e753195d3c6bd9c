-- uses: device_locations
SELECT DISTINCT o.device_id, o.seq, observed_at, fixed_at, latitude, longitude, accuracy_m
FROM player_observations o
ASOF LEFT JOIN device_locations l ON o.device_id = l.device_id AND observed_at >= fixed_at
