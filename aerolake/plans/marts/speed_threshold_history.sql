-- uses: facts_by_run
SELECT run_at, count(velocity) AS speeds, p95_threshold, count(*) FILTER (velocity > p95_threshold) AS above
FROM facts_by_run
JOIN (SELECT run_at, quantile_cont(velocity, 0.95) AS p95_threshold FROM facts_by_run GROUP BY run_at) USING (run_at)
GROUP BY run_at, p95_threshold
HAVING count(velocity) > 10
