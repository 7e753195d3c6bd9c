SELECT * FROM player_observations WHERE received_at <= observed_at + INTERVAL 5 MINUTE
