WITH messages AS (
    SELECT device_id, 'player' AS feed, seq, observed_at AS sent_at, received_at
    FROM player_observations
    UNION ALL
    SELECT device_id, 'gps', seq, delivered_at, received_at FROM gps_deliveries
)
SELECT
    device_id,
    feed,
    count(DISTINCT seq) AS messages,
    count(*) - count(DISTINCT seq) AS repeats,
    max(seq) - min(seq) + 1 - count(DISTINCT seq) AS lost,
    max(delay_us // 1000000 - (delay_us % 1000000 < 0)::INT) AS max_delay_s
FROM (SELECT *, epoch_us(received_at) - epoch_us(sent_at) AS delay_us FROM messages)
GROUP BY device_id, feed
