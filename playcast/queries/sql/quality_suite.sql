-- uses: quality_failures
SELECT
    model,
    column_name,
    check_name,
    if(check_name = 'not_null', coalesce(max(row_count), 0), count(row_count)) AS failures,
    count(row_count) = 0 AS passed
FROM model_checks LEFT JOIN quality_failures USING (model, column_name, check_name)
GROUP BY 1, 2, 3
