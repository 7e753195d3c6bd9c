WITH fields AS (
    SELECT dag_id, run_id, ran_at, counts, unnest(json_keys(counts)) AS mart
    FROM (SELECT *, try_cast(row_counts AS JSON) AS counts FROM run_log WHERE status = 'success')
),
latest AS (
    SELECT dag_id, run_id, mart, ran_at, try_cast(counts ->> mart AS BIGINT) AS row_count
    FROM fields
    WHERE starts_with(mart, 'mart_') AND json_type(counts -> mart) IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, run_id, mart ORDER BY ran_at DESC, row_count DESC
    ) = 1
)
SELECT
    *,
    lag(row_count) OVER (PARTITION BY dag_id, mart ORDER BY ran_at, run_id) AS previous_count,
    coalesce(2 * row_count < previous_count, false) AS dropped
FROM latest
