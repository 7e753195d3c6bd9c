SELECT * FROM gps_deliveries WHERE received_at <= delivered_at + INTERVAL 5 MINUTE
