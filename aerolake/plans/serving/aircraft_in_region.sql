-- uses: current_positions
SELECT 'Europe' AS region, count(*) AS aircraft_count, count(*) FILTER (NOT on_ground) AS airborne_count
FROM current_positions p
WHERE p.region = 'Europe'
