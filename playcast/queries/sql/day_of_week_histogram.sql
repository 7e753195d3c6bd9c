-- uses: plays_enriched
SELECT day_of_week, strftime(play_date, '%a') AS day_label, count(*) AS play_count
FROM plays_enriched
GROUP BY ALL
