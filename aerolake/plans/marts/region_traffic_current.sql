-- uses: current_positions
SELECT region, count(*) AS aircraft_count, run_at AS snapshot_time, run_at AS updated_at
FROM current_positions
GROUP BY region, run_at
