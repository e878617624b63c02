-- Last record of each named step per run.
WITH matrix AS (
    SELECT run_id,
           arg_max(ok, seq) FILTER (WHERE step = 'login') AS login,
           arg_max(ok, seq) FILTER (WHERE step = 'service') AS service,
           arg_max(ok, seq) FILTER (WHERE step = 'category') AS category,
           arg_max(ok, seq) FILTER (WHERE step = 'collect') AS collect
    FROM step_log GROUP BY run_id
)
SELECT * FROM matrix
