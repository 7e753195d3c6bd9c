SELECT (received_at AT TIME ZONE 'UTC')::DATE AS dt, count(*) AS plays FROM bronze_plays GROUP BY 1
