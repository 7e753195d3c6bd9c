-- uses: plays_enriched
SELECT position::BIGINT AS position, time_of_day, count(id) AS play_count
FROM (VALUES (1, 'morning'), (2, 'afternoon'), (3, 'evening'), (4, 'night'))
    bars (position, time_of_day)
LEFT JOIN plays_enriched USING (time_of_day)
WHERE EXISTS (FROM plays_enriched)
GROUP BY ALL
