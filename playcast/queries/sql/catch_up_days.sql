-- uses: day_outcomes, stored_per_day, plays_after_catch_up, weather_after_catch_up
WITH bronze_plays AS (FROM plays_after_catch_up), bronze_weather AS (FROM weather_after_catch_up)
SELECT
    dt,
    outcome,
    CASE
        WHEN outcome = 'no_files' THEN 'load_plays'
        WHEN outcome = 'loaded' AND NOT (SELECT bool_and(passed) FROM ({{quality_suite}}))
            THEN 'quality_suite'
    END AS task_failed,
    coalesce(earlier.plays, 0) AS plays_before,
    coalesce(later.plays, 0) AS plays_after,
    coalesce(hours, 0) AS weather_rows,
    coalesce(enriched, 0) AS enriched_rows
FROM day_outcomes
LEFT JOIN stored_per_day earlier USING (dt)
LEFT JOIN ({{stored_per_day}}) later USING (dt)
LEFT JOIN (SELECT date AS dt, count(*) AS hours FROM bronze_weather GROUP BY 1) USING (dt)
LEFT JOIN (
    SELECT play_date AS dt, count(*) AS enriched FROM ({{plays_enriched}}) GROUP BY 1
) USING (dt)
