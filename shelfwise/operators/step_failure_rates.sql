-- Runs with a result, failed runs and failure rate per step.
WITH matrix AS (
    SELECT run_id,
           arg_max(ok, seq) FILTER (WHERE step = 'login') AS login,
           arg_max(ok, seq) FILTER (WHERE step = 'service') AS service,
           arg_max(ok, seq) FILTER (WHERE step = 'category') AS category,
           arg_max(ok, seq) FILTER (WHERE step = 'collect') AS collect
    FROM step_log GROUP BY run_id
), stacked AS (
    SELECT 'login' AS step, login AS ok FROM matrix UNION ALL
    SELECT 'service', service FROM matrix UNION ALL
    SELECT 'category', category FROM matrix UNION ALL
    SELECT 'collect', collect FROM matrix
), steps AS (SELECT unnest(['login', 'service', 'category', 'collect']) AS step)
SELECT s.step, count(t.ok) AS runs, count(*) FILTER (WHERE t.ok = false) AS failed,
       CASE WHEN count(t.ok) > 0 THEN (count(*) FILTER (WHERE t.ok = false)) / count(t.ok) END AS failure_rate
FROM steps s LEFT JOIN stacked t USING (step) GROUP BY s.step
