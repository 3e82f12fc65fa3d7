-- uses: movements
SELECT airport_iata, event_hour AS hour, count(*) FILTER (NOT landing) AS takeoffs, count(*) FILTER (landing) AS landings
FROM movements
GROUP BY ALL
