WITH entries AS (
    SELECT
        *,
        first(status) OVER (PARTITION BY dag_id, run_id ORDER BY ran_at DESC, status) AS outcome,
        count(*) OVER (PARTITION BY dag_id, status, task_failed) AS alike
    FROM (SELECT DISTINCT * FROM run_log)
)
SELECT
    dag_id,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (outcome = 'failure') AS failed_runs,
    count(DISTINCT run_id) FILTER (outcome = 'success' AND status = 'failure') AS recovered_runs,
    max(ran_at) FILTER (status = 'success') AS last_success_at,
    first(task_failed ORDER BY alike DESC, task_failed)
        FILTER (status = 'failure' AND task_failed IS NOT NULL) AS top_failed_task
FROM entries
GROUP BY dag_id
