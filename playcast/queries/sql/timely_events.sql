-- uses: timely_observations, timely_deliveries
WITH player_observations AS (FROM timely_observations), gps_deliveries AS (FROM timely_deliveries)
SELECT * FROM ({{capture_plays}})
